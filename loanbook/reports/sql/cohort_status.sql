-- uses: open_portfolio
SELECT loan_cohort AS cohort, segment, portfolio_status, count(*) AS loan_count,
    sum(principal_amount) AS total_principal, sum(outstanding) AS total_outstanding,
    (sign(sum(days_overdue)) * ((abs(sum(days_overdue)) * 20 // count(*) + 1) // 2))::BIGINT * 0.1 AS avg_days_overdue,
    max(days_overdue) AS max_days_overdue, if(portfolio_status = 'DELINQUENT', 100.00, 0.00) AS delinquency_pct
FROM open_portfolio
GROUP BY loan_cohort, segment, portfolio_status

-- uses: open_portfolio
SELECT loan_cohort AS cohort, segment, count(*) AS loan_count, count(*) FILTER (is_delinquent) AS delinquent_count,
    sum(principal_amount) AS total_principal, sum(outstanding) AS total_outstanding,
    coalesce(sum(outstanding) FILTER (is_delinquent), 0) AS delinquent_outstanding,
    (sign(sum(days_overdue)) * ((abs(sum(days_overdue)) * 20 // count(*) + 1) // 2))::BIGINT * 0.1 AS avg_days_overdue,
    max(days_overdue) AS max_days_overdue,
    (delinquent_count * 20_000 // loan_count + 1) // 2 * 0.01 AS delinquency_pct
FROM open_portfolio
GROUP BY loan_cohort, segment

-- uses: loan_month_snapshots
SELECT loan_cohort AS cohort, date_diff('month', origination_date, month_end) AS months_on_book,
    count(*) AS cohort_loans, count(*) FILTER (first_bad <= month_end) AS bad_loans,
    sum(if(first_bad <= month_end, principal_amount, 0)) AS bad_principal, bad_loans / cohort_loans AS bad_rate
FROM (SELECT loan_id, min(month_end) FILTER (days_past_due > 30) AS first_bad FROM loan_month_snapshots GROUP BY ALL)
JOIN stage_loans USING (loan_id)
JOIN month_ends ON month_end >= origination_date
GROUP BY cohort, months_on_book

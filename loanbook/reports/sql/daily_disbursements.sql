-- uses: disbursed_loans
SELECT origination_date AS disbursement_date, city, segment, product_type, count(*) AS loan_count,
    sum(principal_amount) AS total_disbursed, avg(principal_amount) AS avg_disbursed,
    min(principal_amount) AS min_disbursed, max(principal_amount) AS max_disbursed
FROM disbursed_loans
GROUP BY ALL

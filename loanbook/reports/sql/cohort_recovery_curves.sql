-- uses: stage_loans, applied_payments
WITH loans AS (
    FROM stage_loans WHERE is_valid AND origination_date <= DATE '2025-09-30'
), calendar AS (
    SELECT loan_cohort AS cohort,
        unnest(generate_series(0, date_diff('month', min(origination_date), DATE '2025-09-30'))) AS months_on_book,
        sum(principal_amount) AS cohort_principal
    FROM loans GROUP BY cohort
), cash AS (
    SELECT loan_cohort AS cohort, date_diff('month', origination_date, payment_date) AS age, payment_amount
    FROM loans JOIN applied_payments USING (loan_id)
    WHERE payment_date BETWEEN origination_date AND DATE '2025-09-30'
)
SELECT calendar.*, sum(if(age = months_on_book, payment_amount, 0)) AS collected,
    sum(if(age <= months_on_book, payment_amount, 0)) AS cumulative_collected,
    cumulative_collected / cohort_principal AS recovery_ratio
FROM calendar LEFT JOIN cash USING (cohort)
GROUP BY calendar.cohort, months_on_book, cohort_principal

-- uses: installment_arrears, stage_loans
SELECT loan_cohort AS cohort, product_type, count(*) AS loan_count, count(*) FILTER (worst > 30) AS defaulted_loans,
    sum(if(worst > 30, principal_amount, 0)) AS defaulted_principal, defaulted_loans / loan_count AS default_rate
FROM (
    SELECT loan_id, max(days_late) AS worst FROM installment_arrears
    WHERE installment_number = 1 AND due_date + 30 < DATE '2025-09-30'
    GROUP BY loan_id
)
JOIN stage_loans USING (loan_id)
WHERE is_valid
GROUP BY cohort, product_type

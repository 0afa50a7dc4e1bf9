-- uses: installment_balances
SELECT installment_id, loan_id, due_date, installment_status,
    CASE
        WHEN balance = 0 THEN 'PAID'
        WHEN paid > 0 THEN 'PARTIAL'
        WHEN due_date < DATE '2025-09-30' THEN 'LATE'
        ELSE 'DUE'
    END AS cash_status,
    total_due, paid
FROM installment_balances
WHERE total_due > 0 AND installment_status IS DISTINCT FROM cash_status

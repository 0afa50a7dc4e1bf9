-- uses: changes_per_run
WITH staged (run, entity, row_id, row_date, amount, code, is_valid, loaded_at) AS (
    SELECT run, 'customers', customer_id, created_at, monthly_income, segment, is_valid, loaded_at
    FROM customers_per_run
    UNION ALL
    SELECT run, 'loans', loan_id, origination_date, principal_amount, loan_status, is_valid, loaded_at
    FROM loans_per_run
    UNION ALL
    SELECT run, 'installments', installment_id, due_date, total_due, installment_status, is_valid, loaded_at
    FROM installments_per_run
)
SELECT * EXCLUDE (run, changed_columns)
FROM staged JOIN changes_per_run USING (run, entity, row_id)
WHERE run = 'both'

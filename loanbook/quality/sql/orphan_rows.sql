-- uses: stage_customers, stage_loans, stage_installments, stage_payments
SELECT 'loans_to_customers' AS link, loan_id AS row_id, customer_id AS missing_id, principal_amount AS amount
FROM stage_loans ANTI JOIN stage_customers USING (customer_id)
UNION ALL
SELECT 'installments_to_loans', installment_id, loan_id, total_due
FROM stage_installments ANTI JOIN stage_loans USING (loan_id)
UNION ALL
SELECT 'payments_to_loans', payment_id, loan_id, payment_amount
FROM stage_payments ANTI JOIN stage_loans USING (loan_id)
UNION ALL
SELECT 'payments_to_installments', payment_id, installment_id, payment_amount
FROM stage_payments ANTI JOIN stage_installments USING (installment_id)

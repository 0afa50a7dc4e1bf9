-- uses: stage_customers, stage_loans, stage_installments, stage_payments
SELECT column_name, observed_value, count(*) AS row_count, min(id) AS example_id
FROM (
    SELECT 'segment', segment, customer_id FROM stage_customers
    WHERE segment NOT IN ('Mass Market', 'Premium', 'SME')
    UNION ALL
    SELECT 'loan_status', loan_status, loan_id FROM stage_loans
    WHERE loan_status NOT IN ('ACTIVE', 'CLOSED', 'DEFAULT')
    UNION ALL
    SELECT 'installment_status', installment_status, installment_id FROM stage_installments
    WHERE installment_status NOT IN ('PAID', 'PARTIAL', 'LATE', 'DUE')
    UNION ALL
    SELECT 'payment_status', payment_status, payment_id FROM stage_payments
    WHERE payment_status NOT IN ('CONFIRMED', 'PENDING', 'REVERSED')
) codes (column_name, observed_value, id)
GROUP BY ALL

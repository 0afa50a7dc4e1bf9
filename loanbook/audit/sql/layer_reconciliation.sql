-- uses: raw_rows_with_reason, stage_customers, stage_loans, applied_payments
WITH kept (entity, row_id, amount, is_usable) AS (
    SELECT 'customers', customer_id, monthly_income, is_valid FROM stage_customers
    UNION ALL SELECT 'loans', loan_id, principal_amount, is_valid FROM stage_loans
    UNION ALL SELECT 'installments', installment_id, principal_due, is_valid FROM stage_installments
    UNION ALL
    SELECT 'payments', payment_id, payment_amount, payment_id IN (SELECT payment_id FROM applied_payments)
    FROM stage_payments
), fates (entity, fate, counted, amount) AS (
    SELECT entity, 'dropped', 1, amount FROM raw_rows_with_reason WHERE reason IS NOT NULL
    UNION ALL
    SELECT entity, 'superseded', 1, amount
    FROM (
        SELECT entity, row_id, amount FROM raw_rows_with_reason WHERE reason IS NULL
        EXCEPT ALL
        SELECT entity, row_id, amount FROM kept
    )
    UNION ALL
    SELECT entity, if(is_usable, 'usable', 'excluded'), 1, amount FROM kept
    UNION ALL
    SELECT entity, unnest(['dropped', 'superseded', 'usable', 'excluded']), 0, 0
    FROM unnest(['customers', 'loans', 'installments', 'payments']) entities (entity)
)
SELECT entity, fate, sum(counted)::BIGINT AS row_count, sum(amount) AS total_amount FROM fates GROUP BY ALL

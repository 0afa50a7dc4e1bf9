WITH versions (entity, row_id, names, cells) AS (
    SELECT 'customers', customer_id, ['full_name', 'city', 'segment', 'monthly_income', 'created_at'],
        [full_name, city, segment, monthly_income::VARCHAR, created_at::VARCHAR]
    FROM raw_customers
    UNION ALL
    SELECT 'loans', loan_id,
        ['customer_id', 'origination_date', 'principal_amount', 'annual_rate', 'term_months',
            'loan_status', 'product_type'],
        [customer_id, origination_date::VARCHAR, principal_amount::VARCHAR, annual_rate::VARCHAR,
            term_months::VARCHAR, loan_status, product_type]
    FROM raw_loans
    UNION ALL
    SELECT 'installments', installment_id,
        ['loan_id', 'installment_number', 'due_date', 'principal_due', 'interest_due', 'installment_status'],
        [loan_id, installment_number::VARCHAR, due_date::VARCHAR, principal_due::VARCHAR, interest_due::VARCHAR,
            installment_status]
    FROM raw_installments
    UNION ALL
    SELECT 'payments', payment_id,
        ['loan_id', 'installment_id', 'payment_date', 'payment_amount', 'payment_channel',
            'payment_status', 'loaded_at'],
        [loan_id, installment_id, payment_date::VARCHAR, payment_amount::VARCHAR, payment_channel,
            payment_status, loaded_at::VARCHAR]
    FROM raw_payments
), repeated AS (
    SELECT entity, row_id, names, count(*) AS row_count, list(DISTINCT cells) AS different
    FROM versions WHERE row_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT entity, row_id, row_count, len(different) AS version_count,
    coalesce(array_to_string(list_filter(names, lambda name, place:
        list_bool_or(list_transform(different, lambda cells: cells[place] IS DISTINCT FROM different[1][place]))
    ), ','), '') AS differing_columns
FROM repeated

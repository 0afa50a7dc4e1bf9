-- uses: stage_payments
-- Violations per rule, in the staged table and in the raw one.
WITH checked AS (
    SELECT 'payments' AS source, * FROM stage_payments
    UNION ALL BY NAME
    SELECT 'raw_payments' AS source, * FROM raw_payments
)
SELECT suite, count(source) AS rows_checked, MAP {
    'row_count *': (count(source) = 0)::BIGINT,
    'not_null payment_id': count(source) - count(payment_id),
    'not_null loan_id': count(source) - count(loan_id),
    'not_null installment_id': count(source) - count(installment_id),
    'not_null payment_date': count(source) - count(payment_date),
    'unique payment_id': count(*) FILTER (copies > 1),
    'in_set payment_status': count(*) FILTER (payment_status NOT IN ('CONFIRMED', 'PENDING', 'REVERSED')),
    'range payment_amount': count(*) FILTER (payment_amount <= 0)
} AS counts
FROM unnest(['payments', 'raw_payments']) suites (suite)
LEFT JOIN (SELECT *, count(payment_id) OVER (PARTITION BY source, payment_id) AS copies FROM checked)
    ON source = suite
GROUP BY suite

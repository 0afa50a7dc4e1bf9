-- uses: stage_installments
-- Violations per rule, in the staged table and in the raw one.
WITH checked AS (
    SELECT 'installments' AS source, * FROM stage_installments
    UNION ALL BY NAME
    SELECT 'raw_installments' AS source, * FROM raw_installments
)
SELECT suite, count(source) AS rows_checked, MAP {
    'row_count *': (count(source) = 0)::BIGINT,
    'not_null installment_id': count(source) - count(installment_id),
    'not_null loan_id': count(source) - count(loan_id),
    'not_null due_date': count(source) - count(due_date),
    'unique installment_id': count(*) FILTER (copies > 1),
    'in_set installment_status': count(*) FILTER (installment_status NOT IN ('PAID', 'PARTIAL', 'LATE', 'DUE')),
    'range principal_due': count(*) FILTER (principal_due <= 0),
    'range interest_due': count(*) FILTER (interest_due < 0),
    'range installment_number': count(*) FILTER (installment_number < 1),
    'range total_due': if(suite = 'installments', count(*) FILTER (total_due < 0), NULL)
} AS counts
FROM unnest(['installments', 'raw_installments']) suites (suite)
LEFT JOIN (SELECT *, count(installment_id) OVER (PARTITION BY source, installment_id) AS copies FROM checked)
    ON source = suite
GROUP BY suite

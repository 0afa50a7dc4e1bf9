-- uses: stage_loans
-- Violations per rule, in the staged table and in the raw one.
WITH checked AS (
    SELECT 'loans' AS source, * FROM stage_loans
    UNION ALL BY NAME
    SELECT 'raw_loans' AS source, * FROM raw_loans
)
SELECT suite, count(source) AS rows_checked, MAP {
    'row_count *': (count(source) = 0)::BIGINT,
    'not_null loan_id': count(source) - count(loan_id),
    'not_null customer_id': count(source) - count(customer_id),
    'not_null origination_date': count(source) - count(origination_date),
    'not_null loan_cohort': if(suite = 'loans', count(source) - count(loan_cohort), NULL),
    'not_null product_type': count(source) - count(product_type),
    'unique loan_id': count(*) FILTER (copies > 1),
    'in_set loan_status': count(*) FILTER (loan_status NOT IN ('ACTIVE', 'CLOSED', 'DEFAULT')),
    'range annual_rate': count(*) FILTER (annual_rate NOT BETWEEN 0.01 AND 0.99),
    'range principal_amount': count(*) FILTER (principal_amount < 1),
    'range term_months': count(*) FILTER (term_months NOT BETWEEN 1 AND 360)
} AS counts
FROM unnest(['loans', 'raw_loans']) suites (suite)
LEFT JOIN (SELECT *, count(loan_id) OVER (PARTITION BY source, loan_id) AS copies FROM checked) ON source = suite
GROUP BY suite

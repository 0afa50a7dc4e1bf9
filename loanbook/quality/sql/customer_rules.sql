-- uses: stage_customers
-- Violations per rule, in the staged table and in the raw one.
WITH checked AS (
    SELECT 'customers' AS source, * FROM stage_customers
    UNION ALL BY NAME
    SELECT 'raw_customers' AS source, * FROM raw_customers
)
SELECT suite, count(source) AS rows_checked, MAP {
    'row_count *': (count(source) = 0)::BIGINT,
    'not_null customer_id': count(source) - count(customer_id),
    'not_null full_name': count(source) - count(full_name),
    'not_null city': count(source) - count(city),
    'not_null created_at': count(source) - count(created_at),
    'unique customer_id': count(*) FILTER (copies > 1),
    'in_set segment': count(*) FILTER (segment NOT IN ('Mass Market', 'Premium', 'SME')),
    'range monthly_income': count(*) FILTER (monthly_income <= 0)
} AS counts
FROM unnest(['customers', 'raw_customers']) suites (suite)
LEFT JOIN (SELECT *, count(customer_id) OVER (PARTITION BY source, customer_id) AS copies FROM checked)
    ON source = suite
GROUP BY suite

-- The staged rows of three inputs: the opening delivery, the next one, and both together.
WITH delivered AS (
    SELECT unnest(['opening', 'both']) AS run, * FROM raw_loans
    UNION ALL
    SELECT unnest(['next', 'both']), * FROM loan_updates
), tidy AS (
    SELECT * REPLACE (
        upper(regexp_replace(loan_status, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS loan_status,
        regexp_replace(product_type, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS product_type)
    FROM (
        SELECT DISTINCT ON (run, loan_id) * FROM delivered
        WHERE loan_id IS NOT NULL
        ORDER BY origination_date DESC NULLS LAST,
            customer_id, principal_amount, annual_rate, term_months, loan_status, product_type
    )
)
SELECT *, strftime(origination_date, '%Y-%m') AS loan_cohort,
    customer_id IS NOT NULL AND origination_date IS NOT NULL AND principal_amount > 0
        AND annual_rate BETWEEN 0.01 AND 0.99 AND term_months > 0
        AND loan_status IN ('ACTIVE', 'CLOSED', 'DEFAULT') AS is_valid,
    if(run = 'opening', TIMESTAMPTZ '2025-10-01 00:00:00Z', TIMESTAMPTZ '2025-11-01 00:00:00Z') AS loaded_at
FROM tidy

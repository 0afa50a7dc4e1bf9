-- The staged rows of three inputs: the opening delivery, the next one, and both together.
WITH delivered AS (
    SELECT unnest(['opening', 'both']) AS run, * FROM raw_customers
    UNION ALL
    SELECT unnest(['next', 'both']), * FROM customer_updates
), tidy AS (
    SELECT run, customer_id,
        regexp_replace(COLUMNS(['full_name', 'city', 'segment']),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS 'tidy_\0',
        monthly_income, created_at,
        monthly_income > 0 AND created_at IS NOT NULL
            AND segment IN ('Mass Market', 'Premium', 'SME') AS is_valid
    FROM (
        SELECT DISTINCT ON (run, customer_id) * FROM delivered
        WHERE customer_id IS NOT NULL
        ORDER BY created_at DESC NULLS LAST, full_name, city, segment, monthly_income
    )
)
SELECT run, customer_id, tidy_full_name AS full_name,
    array_to_string(list_transform(string_split(lower(tidy_city), ''), lambda letter, place:
        if(place = 1 OR regexp_matches(tidy_city[place - 1], '[\t-\r\x{85}\pZ!-&(-/:-@\[-`{-~]'),
            upper(letter), letter)), '') AS city,
    tidy_segment AS segment, monthly_income, created_at, is_valid,
    if(run = 'opening', TIMESTAMPTZ '2025-10-01 00:00:00Z', TIMESTAMPTZ '2025-11-01 00:00:00Z') AS loaded_at
FROM tidy

-- uses: quality_report, refresh_portfolio
WITH attempts AS (
    SELECT attempt, (SELECT count(*) FROM quality_report WHERE violations > share * rows_checked) AS blocking_checks
    FROM (VALUES (1::BIGINT, 0.00), (2, 0.05)) allowed (attempt, share)
)
SELECT attempt, object_name, (blocking_checks > 0)::BIGINT AS exit_status, blocking_checks,
    (SELECT count(*) FROM raw_customers) + (SELECT count(*) FROM raw_loans)
        + (SELECT count(*) FROM raw_installments) + (SELECT count(*) FROM raw_payments) AS raw_rows,
    blocking_checks = 0 AS published, if(published, row_count, NULL) AS row_count,
    if(published, total_amount, NULL) AS total_amount
FROM attempts, refresh_portfolio
WHERE NOT starts_with(object_name, 'stage_')

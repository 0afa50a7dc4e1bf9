-- uses: misbooked_payments
SELECT 'temporal' AS suite, 'not_before_origination' AS check_name, 'payment_date' AS column_name,
    count(*) = 0 AS passed, (SELECT count(*) FROM stage_payments) AS rows_checked, count(*) AS violations,
    coalesce(array_to_string(min(payment_id, 10), ','), '') AS sample_ids
FROM misbooked_payments
WHERE days_before_origination > 0

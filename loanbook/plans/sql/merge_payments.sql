-- uses: stage_payments, reloaded_payments
SELECT DISTINCT ON (payment_id) *
FROM (
    FROM stage_payments
    UNION ALL
    SELECT *, payment_channel IS NULL, payment_status = 'REVERSED', payment_status = 'PENDING',
        TIMESTAMPTZ '2025-11-01 00:00:00Z'
    FROM reloaded_payments
    WHERE epoch_us(loaded_at) > (SELECT coalesce(epoch_us(max(raw_loaded_at)), 0) FROM stage_payments)
)
ORDER BY loaded_at DESC

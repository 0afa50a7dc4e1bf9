-- uses: reloaded_payments
-- The staged payments once the skipped ones have been recovered.
SELECT * RENAME (loaded_at AS raw_loaded_at), payment_status = 'REVERSED' AS is_reversed,
    payment_status = 'PENDING' AS is_pending
FROM reloaded_payments

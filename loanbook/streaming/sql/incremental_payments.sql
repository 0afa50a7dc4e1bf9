-- uses: loadable_payments
SELECT DISTINCT ON (payment_id) * RENAME (loaded_at AS raw_loaded_at), payment_channel IS NULL AS has_null_channel,
    payment_status = 'REVERSED' AS is_reversed, payment_status = 'PENDING' AS is_pending
FROM loadable_payments
WHERE payment_id IS NOT NULL
ORDER BY raw_loaded_at DESC, loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status

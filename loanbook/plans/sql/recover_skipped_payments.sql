-- uses: merge_payments, reloaded_payments
SELECT *, if(payment_id IN (SELECT payment_id FROM merge_payments), 'replace', 'insert') AS action
FROM (
    SELECT * RENAME (loaded_at AS raw_loaded_at) FROM reloaded_payments
    EXCEPT
    SELECT * EXCLUDE (has_null_channel, is_reversed, is_pending, loaded_at) FROM merge_payments
)

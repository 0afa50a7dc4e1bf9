-- uses: ingest_payments
-- The winning raw row of each payment over both deliveries, whatever the mark.
SELECT DISTINCT ON (payment_id) *
FROM (FROM raw_payments UNION ALL SELECT * EXCLUDE (line_id) FROM ingest_payments)
WHERE payment_id IS NOT NULL AND payment_amount > 0 AND epoch_us(loaded_at) > 0
    AND installment_id IN (
        SELECT installment_id FROM raw_installments UNION SELECT installment_id FROM installment_updates)
ORDER BY loaded_at DESC, loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status

-- uses: typed_inbox
SELECT line_id, payment_id, loan_id, installment_id, typed_date AS payment_date, typed_amount AS payment_amount,
    payment_channel, payment_status, TIMESTAMPTZ '2025-11-01 00:00:00Z' AS loaded_at
FROM typed_inbox
WHERE reason = ''

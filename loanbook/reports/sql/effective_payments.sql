-- uses: stage_payments
SELECT * FROM stage_payments WHERE payment_status NOT IN ('REVERSED', 'PENDING')

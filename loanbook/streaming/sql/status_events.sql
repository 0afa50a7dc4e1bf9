SELECT * FROM raw_payments WHERE payment_id IS NOT NULL AND payment_amount > 0 AND epoch_us(loaded_at) > 0

SELECT * FROM raw_payments
WHERE payment_amount > 0 AND epoch_us(loaded_at) > 0
    AND installment_id IN (SELECT installment_id FROM raw_installments)

-- uses: effective_payments
SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, installment_id, payment_date, payment_amount,
    payment_date - lag(payment_date) OVER alike AS days_apart
FROM effective_payments
WHERE payment_date IS NOT NULL
WINDOW alike AS (PARTITION BY installment_id, payment_amount ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 3

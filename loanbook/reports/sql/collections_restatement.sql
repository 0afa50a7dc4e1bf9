-- uses: loadable_payments, effective_payments
WITH at_each_close AS (
    SELECT DISTINCT ON (payment_id, month) *
    FROM (SELECT DISTINCT payment_id, strftime(payment_date, '%Y-%m') AS month FROM loadable_payments)
    JOIN loadable_payments USING (payment_id)
    WHERE strftime(timezone('UTC', loaded_at), '%Y-%m') <= month
    ORDER BY loaded_at DESC, loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status
), reported AS (
    SELECT payment_id, month, payment_amount AS was FROM at_each_close
    WHERE strftime(payment_date, '%Y-%m') = month AND payment_status NOT IN ('REVERSED', 'PENDING')
), present AS (
    SELECT payment_id, strftime(payment_date, '%Y-%m') AS month, payment_amount AS now
    FROM effective_payments WHERE payment_date IS NOT NULL
)
SELECT month AS payment_month, coalesce(sum(was), 0) AS reported_amount, coalesce(sum(now), 0) AS current_amount,
    current_amount - reported_amount AS restatement, count(*) - count(was) AS added_payments,
    count(*) - count(now) AS removed_payments, count(*) FILTER (was <> now) AS corrected_payments
FROM reported FULL JOIN present USING (payment_id, month)
GROUP BY month

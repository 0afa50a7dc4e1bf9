-- uses: stage_payments, effective_payments, applied_payments
SELECT strftime(payment_date, '%Y-%m') AS payment_month, count(*) AS payment_count,
    sum(payment_amount) AS staged_amount,
    sum(if(payment_status = 'REVERSED', payment_amount, 0)) AS reversed,
    sum(if(payment_status = 'PENDING', payment_amount, 0)) AS pending,
    sum(if(payment_status IS NULL, payment_amount, 0)) AS without_status,
    sum(if(is_effective AND NOT is_applied, payment_amount, 0)) AS unapplied,
    sum(if(is_applied, payment_amount, 0)) AS collected
FROM (
    SELECT *, payment_id IN (SELECT payment_id FROM effective_payments) AS is_effective,
        payment_id IN (SELECT payment_id FROM applied_payments) AS is_applied
    FROM stage_payments
)
GROUP BY payment_month

-- uses: stage_payments
SELECT *, reversed_count / payment_count AS reversal_rate,
    collected / nullif(sum(collected) OVER (PARTITION BY payment_month), 0) AS month_share
FROM (
    SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_channel, count(*) AS payment_count,
        count(*) FILTER (is_reversed) AS reversed_count, count(*) FILTER (is_pending) AS pending_count,
        coalesce(sum(payment_amount) FILTER (NOT is_reversed AND NOT is_pending), 0) AS collected
    FROM stage_payments GROUP BY ALL
)

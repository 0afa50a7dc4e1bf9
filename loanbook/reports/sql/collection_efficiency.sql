-- uses: stage_installments, effective_payments
WITH capped AS (
    SELECT due_date, total_due,
        least(total_due, sum(if(payment_date <= due_date, payment_amount, 0))) AS on_time,
        least(total_due, sum(if(payment_date <= due_date + 30, payment_amount, 0))) AS in_30_days,
        least(total_due, coalesce(sum(payment_amount), 0)) AS to_date
    FROM stage_installments
    LEFT JOIN (FROM effective_payments WHERE payment_date <= DATE '2025-09-30') USING (installment_id)
    WHERE total_due > 0 AND due_date <= DATE '2025-09-30'
    GROUP BY installment_id, due_date, total_due
)
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS installment_count, sum(total_due) AS billed,
    sum(on_time) AS collected_on_time, sum(in_30_days) AS collected_30d, sum(to_date) AS collected_to_date,
    collected_to_date / billed AS efficiency
FROM capped
GROUP BY due_month

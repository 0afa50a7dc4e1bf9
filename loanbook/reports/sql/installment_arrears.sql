-- uses: stage_installments, effective_payments
SELECT installment_id, loan_id, installment_number, due_date, total_due,
    min(payment_date) FILTER (paid_by_then >= total_due) AS settled_date,
    greatest(total_due - coalesce(sum(payment_amount), 0), 0) AS unpaid,
    greatest(coalesce(settled_date, DATE '2025-09-30') - due_date, 0) AS days_late
FROM stage_installments
LEFT JOIN (
    SELECT installment_id, payment_date, payment_amount,
        sum(payment_amount) OVER (PARTITION BY installment_id ORDER BY payment_date) AS paid_by_then
    FROM effective_payments WHERE payment_date <= DATE '2025-09-30'
) USING (installment_id)
WHERE total_due > 0
GROUP BY installment_id, loan_id, installment_number, due_date, total_due

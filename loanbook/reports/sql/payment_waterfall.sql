-- uses: stage_installments, applied_payments
WITH debts AS (
    SELECT loan_id, installment_id, total_due,
        sum(total_due) OVER (PARTITION BY loan_id ORDER BY due_date, installment_id) AS owed
    FROM stage_installments WHERE total_due > 0
), cash AS (
    SELECT loan_id, payment_id, payment_amount,
        sum(payment_amount) OVER (PARTITION BY loan_id ORDER BY payment_date NULLS LAST, payment_id) AS paid
    FROM applied_payments
), shares AS (
    SELECT payment_id, installment_id, loan_id,
        least(paid, owed) - greatest(paid - payment_amount, owed - total_due) AS allocated
    FROM cash JOIN debts USING (loan_id) WHERE allocated > 0
)
FROM shares
UNION ALL
SELECT payment_id, NULL, loan_id, payment_amount - coalesce(sum(allocated), 0) AS surplus
FROM cash LEFT JOIN shares USING (loan_id, payment_id)
GROUP BY payment_id, loan_id, payment_amount
HAVING surplus > 0

-- uses: stage_installments, effective_payments
SELECT installment_id, bill.loan_id, due_date, installment_status, total_due,
    count(payment_id) AS payment_count, coalesce(sum(payment_amount), 0) AS paid,
    if(paid > total_due, 0, total_due - paid) AS balance
FROM stage_installments bill LEFT JOIN effective_payments USING (installment_id)
GROUP BY installment_id, bill.loan_id, due_date, installment_status, total_due

-- uses: effective_payments, stage_installments
SELECT payment_id, installment_id, bill.loan_id, payment_date, payment_amount, due_date, total_due,
    payment_date - due_date AS delay
FROM effective_payments JOIN stage_installments bill USING (installment_id)

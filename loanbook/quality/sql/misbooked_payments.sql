-- uses: stage_loans, stage_installments, stage_payments
SELECT payment_id, payment.loan_id, installment_id, bill.loan_id AS installment_loan_id, payment_date, payment_amount,
    coalesce(payment.loan_id <> bill.loan_id, false) AS wrong_loan,
    greatest(origination_date - payment_date, 0) AS days_before_origination
FROM stage_payments payment
LEFT JOIN stage_installments bill USING (installment_id)
LEFT JOIN stage_loans loan ON loan.loan_id = payment.loan_id
WHERE wrong_loan OR days_before_origination > 0

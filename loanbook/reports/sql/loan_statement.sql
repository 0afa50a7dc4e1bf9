-- uses: stage_installments, applied_payments
SELECT loan_id, row_number() OVER lines AS line_number, entry_date, entry_type, entry_id, amount,
    sum(amount) OVER lines AS running_balance
FROM (
    SELECT loan_id, due_date, 'charge', installment_id, total_due FROM stage_installments
    UNION ALL
    SELECT loan_id, payment_date, 'payment', payment_id, -payment_amount FROM applied_payments
) entries (loan_id, entry_date, entry_type, entry_id, amount)
WHERE entry_date <= DATE '2025-09-30' AND amount IS NOT NULL
WINDOW lines AS (PARTITION BY loan_id ORDER BY entry_date, entry_type, entry_id)

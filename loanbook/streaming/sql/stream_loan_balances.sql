-- uses: loan_positions, applied_payments
SELECT loan_id, count(payment_id) AS payment_count, coalesce(sum(payment_amount), 0) AS paid,
    max(payment_date) AS last_payment_date, outstanding
FROM loan_positions LEFT JOIN applied_payments USING (loan_id)
WHERE installment_count > 0
GROUP BY loan_id, outstanding

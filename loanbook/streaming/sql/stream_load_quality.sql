-- uses: stage_loans
SELECT timezone('UTC', payment.loaded_at)::DATE AS load_date, count(*) AS row_count,
    count(*) - count(payment_id) AS null_ids,
    count(*) - count(*) FILTER (payment_amount > 0) AS bad_amounts,
    count(*) - count(payment_channel) AS null_channels,
    count(*) - count(*) FILTER (payment_status IN ('CONFIRMED', 'PENDING', 'REVERSED')) AS bad_statuses,
    count(*) - count(known.installment_id) AS unknown_installments,
    count(*) - count(loan.loan_id) AS unknown_loans,
    count(*) FILTER (payment_date < origination_date) AS before_origination
FROM raw_payments payment
LEFT JOIN (SELECT DISTINCT installment_id FROM raw_installments) known USING (installment_id)
LEFT JOIN stage_loans loan USING (loan_id)
GROUP BY load_date

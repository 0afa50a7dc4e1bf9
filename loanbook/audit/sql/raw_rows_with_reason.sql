-- Every raw row, with the reason for which staging drops it, if any.
SELECT 'customers' AS entity, customer_id AS row_id, monthly_income AS amount,
    if(customer_id IS NULL, 'null_id', NULL) AS reason
FROM raw_customers
UNION ALL
SELECT 'loans', loan_id, principal_amount, if(loan_id IS NULL, 'null_id', NULL) FROM raw_loans
UNION ALL
SELECT 'installments', installment_id, principal_due,
    CASE
        WHEN installment_id IS NULL THEN 'null_id'
        WHEN NOT EXISTS (FROM raw_loans WHERE loan_id = bill.loan_id) THEN 'unknown_loan'
        WHEN NOT EXISTS (FROM raw_loans WHERE loan_id = bill.loan_id AND term_months >= installment_number)
            THEN 'outside_term'
        WHEN NOT EXISTS (FROM raw_loans WHERE loan_id = bill.loan_id AND term_months >= installment_number
            AND origination_date <= due_date) THEN 'before_origination'
    END
FROM raw_installments bill
UNION ALL
SELECT 'payments', payment_id, payment_amount,
    CASE
        WHEN payment_id IS NULL THEN 'null_id'
        WHEN coalesce(payment_amount, 0) <= 0 THEN 'bad_amount'
        WHEN NOT EXISTS (FROM raw_installments WHERE installment_id = payment.installment_id) THEN 'unknown_installment'
        WHEN coalesce(epoch_us(loaded_at), 0) <= 0 THEN 'below_mark'
    END
FROM raw_payments payment

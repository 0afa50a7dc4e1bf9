-- uses: installment_arrears, stage_loans
SELECT granted.loan_id, customer_id, granted.origination_date, granted.principal_amount,
    count(*) AS overdue_installments, sum(total_due) AS overdue_billed,
    max(granted.origination_date - due_date) AS max_days_late
FROM stage_loans granted
JOIN stage_loans other USING (customer_id)
JOIN installment_arrears bill ON bill.loan_id = other.loan_id
WHERE granted.is_valid AND other.is_valid AND other.loan_id <> granted.loan_id
    AND due_date < granted.origination_date AND coalesce(settled_date > granted.origination_date, true)
GROUP BY ALL

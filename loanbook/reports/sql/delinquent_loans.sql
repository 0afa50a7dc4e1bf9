-- uses: stage_loans, stage_customers, loan_positions
SELECT loan_id, customer_id, full_name AS customer_name, city, segment, product_type, loan_cohort AS cohort,
    origination_date AS disbursement_date, principal_amount, loan_status,
    late_installments, days_overdue, outstanding, recovered
FROM stage_loans loan JOIN stage_customers USING (customer_id) JOIN loan_positions USING (loan_id)
WHERE loan.is_valid AND loan_status <> 'CLOSED' AND installment_count > 0 AND portfolio_status = 'DELINQUENT'

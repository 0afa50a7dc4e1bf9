-- uses: disbursed_loans, stage_installments
SELECT customer_id, segment, monthly_income, count(DISTINCT loan_id) AS loan_count, sum(total_due) AS monthly_due,
    monthly_due / monthly_income AS burden, monthly_due * 2.5 > monthly_income AS over_limit
FROM stage_installments bill JOIN disbursed_loans USING (loan_id)
WHERE bill.is_valid AND due_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31' AND loan_status <> 'CLOSED'
GROUP BY customer_id, segment, monthly_income

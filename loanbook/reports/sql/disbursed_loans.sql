-- uses: stage_loans, stage_customers
SELECT loan.*, city, segment, monthly_income
FROM stage_loans loan JOIN stage_customers borrower USING (customer_id)
WHERE loan.is_valid AND borrower.is_valid

-- uses: disbursed_loans, loan_positions
SELECT *, portfolio_status = 'DELINQUENT' AS is_delinquent
FROM disbursed_loans JOIN loan_positions USING (loan_id)
WHERE loan_status <> 'CLOSED'

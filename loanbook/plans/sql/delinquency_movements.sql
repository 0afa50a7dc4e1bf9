-- uses: delinquent_loans, later_delinquent_loans, later_stage_loans, later_loan_positions
SELECT loan_id, loan.customer_id,
    CASE
        WHEN later.loan_id IS NOT NULL THEN 'entered'
        WHEN loan.loan_status = 'CLOSED' THEN 'closed'
        WHEN loan.is_valid AND portfolio_status = 'CURRENT' THEN 'cured'
        ELSE 'excluded'
    END AS movement,
    earlier.days_overdue AS days_overdue_before, earlier.outstanding AS outstanding_before,
    standing.days_overdue, standing.outstanding
FROM later_stage_loans loan
JOIN later_loan_positions standing USING (loan_id)
LEFT JOIN delinquent_loans earlier USING (loan_id)
LEFT JOIN later_delinquent_loans later USING (loan_id)
WHERE (earlier.loan_id IS NULL) <> (later.loan_id IS NULL)

-- uses: installment_balances, stage_loans
WITH split AS (
    SELECT bill.*, paid, least(paid, interest_due) AS to_interest,
        least(paid, bill.total_due) - to_interest AS to_principal,
        bill.installment_status IN ('LATE', 'DUE', 'PARTIAL') AS is_open
    FROM stage_installments bill JOIN installment_balances USING (installment_id)
    WHERE is_valid AND bill.loan_id IN (SELECT loan_id FROM stage_loans WHERE is_valid AND loan_status <> 'CLOSED')
)
SELECT loan_id, sum(to_interest) AS interest_paid, sum(to_principal) AS principal_paid,
    sum(paid - to_interest - to_principal) AS excess_paid,
    sum(if(is_open, interest_due - to_interest, 0)) AS interest_outstanding,
    sum(if(is_open, principal_due - to_principal, 0)) AS principal_outstanding
FROM split
GROUP BY loan_id

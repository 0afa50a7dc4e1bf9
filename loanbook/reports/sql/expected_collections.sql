-- uses: amortization_schedule, stage_installments
SELECT strftime(due_date, '%Y-%m') AS due_month, product_type,
    if(is_late, 'DELINQUENT', 'CURRENT') AS portfolio_status, count(DISTINCT loan_id) AS loan_count,
    sum(principal_due) AS expected_principal, sum(interest_due) AS expected_interest,
    sum(closing_balance) AS remaining_principal
FROM amortization_schedule
JOIN stage_loans USING (loan_id)
LEFT JOIN (SELECT loan_id, bool_or(installment_status = 'LATE') AS is_late FROM stage_installments GROUP BY ALL)
    USING (loan_id)
WHERE due_date > DATE '2025-09-30' AND loan_status = 'ACTIVE'
GROUP BY ALL

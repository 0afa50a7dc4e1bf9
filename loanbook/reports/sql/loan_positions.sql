-- uses: stage_loans, installment_balances, report_day
SELECT loan_id,
    if(bool_or(loan_status = 'DEFAULT' OR installment_status = 'LATE'), 'DELINQUENT', 'CURRENT') AS portfolio_status,
    count(installment_id) AS installment_count,
    count(*) FILTER (installment_status = 'LATE') AS late_installments,
    max(if(installment_status = 'LATE', (FROM report_day) - due_date, 0)) AS days_overdue,
    sum(if(installment_status IN ('LATE', 'DUE', 'PARTIAL'), balance, 0)) AS outstanding,
    sum(if(installment_status = 'PAID', total_due, 0)) AS recovered
FROM stage_loans LEFT JOIN installment_balances USING (loan_id)
GROUP BY loan_id

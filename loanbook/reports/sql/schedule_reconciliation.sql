-- uses: amortization_schedule, stage_installments
SELECT loan_id, installment_number,
    CASE
        WHEN count(installment_id) = 0 THEN 'missing'
        WHEN count(installment_id) > 1 THEN 'repeated'
        WHEN bool_or(bill.due_date <> plan.due_date) THEN 'date_differs'
        WHEN bool_and(abs(bill.principal_due - plan.principal_due) <= 1
            AND abs(bill.interest_due - plan.interest_due) <= 1) IS NOT TRUE THEN 'amount_differs'
    END AS finding,
    count(installment_id) AS billed_rows, min(plan.principal_due + plan.interest_due) AS planned_total,
    sum(total_due) AS billed_total
FROM amortization_schedule plan LEFT JOIN stage_installments bill USING (loan_id, installment_number)
WHERE plan.due_date <= DATE '2025-09-30'
GROUP BY loan_id, installment_number
HAVING finding IS NOT NULL

-- uses: stage_loans, stage_customers, stage_installments, effective_payments
WITH scale (category, from_days, principal_rate, interest_rate) AS (
    VALUES ('A', 0, 0.01, 0.01), ('B', 31, 0.032, 0.032), ('C', 61, 0.2, 1), ('D', 91, 0.5, 1), ('E', 181, 1, 1)
), bills AS (
    SELECT bill.loan_id, due_date, total_due, greatest(principal_due, 0) AS principal,
        greatest(interest_due, 0) AS interest, sum(if(payment_date <= DATE '2025-09-30', payment_amount, 0)) AS paid
    FROM stage_installments bill LEFT JOIN effective_payments USING (installment_id)
    WHERE total_due > 0
    GROUP BY installment_id, bill.loan_id, due_date, total_due, principal_due, interest_due
), exposures AS (
    SELECT loan_id, customer_id, product_type, loan_status,
        greatest(DATE '2025-09-30' - min(due_date) FILTER (paid < total_due), 0) AS days_past_due,
        greatest(principal_amount - sum(least(greatest(paid - interest, 0), principal)), 0) AS principal_outstanding,
        sum(if(due_date <= DATE '2025-09-30', greatest(interest - paid, 0), 0)) AS interest_outstanding
    FROM stage_loans LEFT JOIN bills USING (loan_id)
    WHERE is_valid AND loan_status <> 'CLOSED'
    GROUP BY loan_id, customer_id, product_type, loan_status, principal_amount
), graded AS (
    SELECT *, if(loan_status = 'DEFAULT', 'E',
        (SELECT max(category) FROM scale WHERE from_days <= days_past_due)) AS own_category
    FROM exposures
)
SELECT loan_id, customer_id, segment, product_type, days_past_due, own_category, risk_category,
    principal_outstanding, interest_outstanding,
    round(principal_outstanding * principal_rate, 2) AS principal_provision,
    round(interest_outstanding * interest_rate, 2) AS interest_provision,
    principal_provision + interest_provision AS provision
FROM (SELECT *, max(own_category) OVER (PARTITION BY customer_id) AS risk_category FROM graded)
JOIN scale ON category = risk_category
LEFT JOIN stage_customers USING (customer_id)

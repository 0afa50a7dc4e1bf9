-- uses: delinquent_loans, applied_payments
SELECT city,
    row_number() OVER (PARTITION BY city ORDER BY days_overdue DESC, outstanding DESC NULLS LAST, loan_id) AS ranking,
    loan_id, customer_id, customer_name, days_overdue, outstanding,
    payment_date AS last_payment_date, payment_amount AS last_payment_amount
FROM delinquent_loans
LEFT JOIN (
    SELECT DISTINCT ON (loan_id) * FROM applied_payments
    WHERE payment_date <= DATE '2025-09-30'
    ORDER BY payment_date DESC, payment_id DESC
) USING (loan_id)
QUALIFY ranking <= 10

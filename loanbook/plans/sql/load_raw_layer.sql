WITH landed (entity, id, amount) AS (
    SELECT 'customers', customer_id, monthly_income FROM (FROM raw_customers UNION ALL FROM customer_updates)
    UNION ALL
    SELECT 'loans', loan_id, principal_amount FROM (FROM raw_loans UNION ALL FROM loan_updates)
    UNION ALL
    SELECT 'installments', installment_id, principal_due
    FROM (FROM raw_installments UNION ALL FROM installment_updates)
    UNION ALL
    SELECT 'payments', payment_id, payment_amount FROM raw_payments
)
SELECT name AS entity, count(entity) AS row_count, count(entity) - count(id) AS null_ids,
    count(DISTINCT id) AS distinct_ids, coalesce(sum(amount), 0) AS total_amount
FROM unnest(['customers', 'loans', 'installments', 'payments']) entities (name)
LEFT JOIN landed ON entity = name
GROUP BY name

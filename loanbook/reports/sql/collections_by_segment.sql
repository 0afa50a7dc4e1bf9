-- uses: applied_payments, stage_loans, stage_customers
SELECT strftime(payment_date, '%Y-%m') AS payment_month, segment, product_type,
    count(*) AS payment_count, count(DISTINCT loan_id) AS loan_count, sum(payment_amount) AS total_collected,
    coalesce(sum(payment_amount) FILTER (delay > 0), 0) AS late_collected,
    sum(payment_amount::DOUBLE * delay) FILTER (delay > 0) / sum(payment_amount) FILTER (delay > 0) AS avg_days_late
FROM applied_payments LEFT JOIN stage_loans USING (loan_id) LEFT JOIN stage_customers USING (customer_id)
GROUP BY ALL

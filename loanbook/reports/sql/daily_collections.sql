-- uses: applied_payments
-- DuckDB divides decimals as doubles, so the percentage is rounded in whole numbers.
SELECT payment_date AS collection_date, count(*) AS payment_count, sum(payment_amount) AS total_collected,
    coalesce(sum(payment_amount) FILTER (delay <= 0), 0) AS on_time_collected,
    coalesce(sum(payment_amount) FILTER (delay > 0), 0) AS late_collected,
    ((((late_collected * 100)::HUGEINT * 2_000_000_000 // (total_collected * 100)::HUGEINT + 1) // 2 + 50_000)
        // 100_000)::DECIMAL(27, 0) * 0.01 AS late_pct,
    count(*) FILTER (delay > 0) AS late_payment_count
FROM applied_payments
GROUP BY payment_date

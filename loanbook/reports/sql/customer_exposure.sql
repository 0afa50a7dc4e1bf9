-- uses: open_portfolio
SELECT *, row_number() OVER ranked AS exposure_rank,
    sum(exposure) OVER ranked / nullif(sum(exposure) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, count(*) AS loan_count, count(*) FILTER (is_delinquent) AS delinquent_count,
        sum(principal_amount) AS total_principal, coalesce(sum(outstanding), 0) AS exposure,
        max(days_overdue) AS max_days_overdue
    FROM open_portfolio GROUP BY customer_id
)
WINDOW ranked AS (ORDER BY exposure DESC, customer_id)

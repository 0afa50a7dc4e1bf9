-- uses: open_portfolio
WITH borrowers AS (
    SELECT city, count(*) AS loans, coalesce(sum(outstanding), 0) AS owed,
        coalesce(sum(outstanding) FILTER (is_delinquent), 0) AS at_risk
    FROM open_portfolio GROUP BY city, customer_id
)
SELECT city, count(*) AS customer_count, sum(loans)::BIGINT AS loan_count, sum(owed) AS exposure,
    sum(at_risk) AS delinquent_exposure, sum(owed) / nullif(sum(sum(owed)) OVER (), 0) AS portfolio_share,
    sum(share * share) AS borrower_concentration
FROM (SELECT *, owed / nullif(sum(owed) OVER (PARTITION BY city), 0) AS share FROM borrowers)
GROUP BY city

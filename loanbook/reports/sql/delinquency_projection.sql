-- uses: roll_rates
WITH RECURSIVE states AS (
    SELECT unnest(['current', '1_30', '31_60', '61_90', 'over_90', 'repaid']) AS state
), chances AS MATERIALIZED (
    SELECT state, coalesce(to_state, state) AS next_state,
        coalesce(sum(loan_count) / sum(sum(loan_count)) OVER (PARTITION BY state), 1) AS chance
    FROM states LEFT JOIN roll_rates ON from_state = state
    GROUP BY state, to_state
    UNION ALL
    SELECT state, state, 0 FROM states
), path (months_ahead, state, expected_loans) AS (
    SELECT 0::BIGINT, state, count(loan_id)::DOUBLE
    FROM states LEFT JOIN (FROM loan_month_snapshots WHERE month_end = DATE '2025-09-30') USING (state)
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_loans * chance)
    FROM path JOIN chances USING (state)
    WHERE months_ahead < 24
    GROUP BY ALL
)
FROM path

-- uses: daily_disbursements, daily_collections
WITH flows (day, lent, received, late) AS (
    SELECT disbursement_date, total_disbursed, 0, 0 FROM daily_disbursements
    UNION ALL
    SELECT collection_date, 0, total_collected, late_collected FROM daily_collections
), days AS (
    SELECT day AS flow_date, coalesce(sum(lent), 0) AS disbursed, coalesce(sum(received), 0) AS collected,
        coalesce(sum(late), 0) AS late
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM flows)
    LEFT JOIN flows USING (day)
    GROUP BY day
)
SELECT flow_date, disbursed, collected, collected - disbursed AS net_flow,
    sum(collected - disbursed) OVER (ORDER BY flow_date) AS cumulative_net,
    sum(collected) OVER (ORDER BY flow_date ROWS 6 PRECEDING) AS collected_7d,
    sum(collected) OVER month AS collected_30d,
    sum(late) OVER month / nullif(sum(collected) OVER month, 0) AS late_share_30d
FROM days
WINDOW month AS (ORDER BY flow_date ROWS 29 PRECEDING)

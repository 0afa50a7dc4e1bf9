-- uses: misbooked_payments
WITH RECURSIVE links AS (
    SELECT loan_id AS one, installment_loan_id AS other FROM misbooked_payments
    WHERE wrong_loan AND one IN (SELECT loan_id FROM stage_loans) AND other IN (SELECT loan_id FROM stage_loans)
), both_ways AS MATERIALIZED (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reached (origin, node) AS (
    SELECT one, one FROM both_ways
    UNION
    SELECT origin, other FROM reached JOIN both_ways ON one = node WHERE other > origin
), members AS (
    SELECT node, min(origin) AS group_id FROM reached GROUP BY node
)
SELECT node AS loan_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_payments
FROM members
JOIN (SELECT group_id, count(*) AS group_payments FROM links JOIN members ON node = one GROUP BY ALL) USING (group_id)

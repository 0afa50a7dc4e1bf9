-- uses: loan_month_snapshots
SELECT later.month_end, earlier.state AS from_state, later.state AS to_state, count(*) AS loan_count,
    sum(principal_amount) AS principal,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month_end, earlier.state) AS roll_rate
FROM loan_month_snapshots later
JOIN stage_loans USING (loan_id)
JOIN loan_month_snapshots earlier
    ON earlier.loan_id = later.loan_id AND last_day(earlier.month_end + 1) = later.month_end
GROUP BY later.month_end, earlier.state, later.state

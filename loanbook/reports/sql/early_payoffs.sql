-- uses: stage_loans, amortization_schedule
-- Replays each plan month by month, in cents.
WITH RECURSIVE counted AS (
    SELECT prepayment_id, loan_id, (prepaid_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        min(installment_number) AS installment_number
    FROM loan_prepayments JOIN stage_loans USING (loan_id) JOIN amortization_schedule USING (loan_id)
    WHERE prepaid_amount > 0 AND prepaid_on BETWEEN origination_date AND due_date
    GROUP BY ALL
), months AS (
    SELECT loan_id, installment_number, due_date, interest_due, (annual_rate * 1_000_000_000)::HUGEINT AS rate,
        (principal_due::DECIMAL(28, 2) * 100)::HUGEINT AS planned, count(cents) AS prepayments,
        coalesce(sum(cents), 0) AS offered
    FROM amortization_schedule JOIN stage_loans USING (loan_id) LEFT JOIN counted USING (loan_id, installment_number)
    WHERE loan_id IN (SELECT loan_id FROM counted)
    GROUP BY ALL
), balances (loan_id, installment_number, opening) AS (
    SELECT loan_id, 1::BIGINT, (principal_amount::DECIMAL(28, 2) * 100)::HUGEINT FROM stage_loans
    UNION ALL
    SELECT loan_id, installment_number + 1, greatest(opening - planned - offered, 0)
    FROM balances JOIN months USING (loan_id, installment_number)
)
SELECT loan_id, sum(prepayments)::BIGINT AS prepayment_count,
    sum(least(offered, greatest(opening - planned, 0)))::DECIMAL(28, 0) * 0.01 AS principal_prepaid,
    sum(offered)::DECIMAL(28, 0) * 0.01 - principal_prepaid AS excess_prepaid,
    min(due_date) FILTER (opening <= planned + offered) AS payoff_date,
    count(*) FILTER (opening = 0) AS months_saved, sum(interest_due) AS planned_interest,
    planned_interest - sum((opening * rate + 6_000_000_000) // 12_000_000_000)::DECIMAL(28, 0) * 0.01 AS interest_lost
FROM balances JOIN months USING (loan_id, installment_number)
GROUP BY loan_id

-- uses: amortization_schedule, applied_payments
-- The recursion counts in cents.
WITH RECURSIVE periods AS (
    SELECT loan_id, installment_number AS period, due_date AS period_end,
        lag(due_date, 1, DATE '-infinity') OVER (PARTITION BY loan_id ORDER BY period) AS period_before
    FROM amortization_schedule WHERE due_date <= DATE '2025-09-30'
), receipts AS MATERIALIZED (
    SELECT periods.loan_id, period, (coalesce(sum(payment_amount), 0) * 100)::HUGEINT AS cash
    FROM periods LEFT JOIN applied_payments payment
        ON payment.loan_id = periods.loan_id AND payment_date > period_before AND payment_date <= period_end
    GROUP BY ALL
), rolled (loan_id, rate, done, accrued, received, refunded, balance) AS (
    SELECT loan_id, (annual_rate * 1_000_000_000)::HUGEINT, 0::BIGINT, 0::HUGEINT, 0::HUGEINT, 0::HUGEINT,
        (principal_amount::DECIMAL(28, 2) * 100)::HUGEINT
    FROM stage_loans WHERE is_valid AND term_months <= 360 AND loan_status <> 'CLOSED'
    UNION ALL
    SELECT state.loan_id, rate, period, accrued + interest, received + cash,
        refunded + greatest(cash - balance - interest, 0), greatest(balance + interest - cash, 0)
    FROM (SELECT *, (balance * rate + 6_000_000_000) // 12_000_000_000 AS interest FROM rolled) state
    JOIN receipts ON receipts.loan_id = state.loan_id AND period = done + 1
)
SELECT DISTINCT ON (loan_id) loan_id, done AS periods, accrued::DECIMAL(35, 0) * 0.01 AS interest_accrued,
    received::DECIMAL(35, 0) * 0.01 AS cash_received, refunded::DECIMAL(35, 0) * 0.01 AS refunded,
    balance::DECIMAL(35, 0) * 0.01 AS book_balance
FROM rolled
ORDER BY done DESC

-- uses: stage_loans
WITH in_cents AS (
    SELECT *, (principal_amount::DECIMAL(28, 2) * 100)::HUGEINT AS lent,
        lent - lent // term_months * (number - 1) AS opening,
        if(number = term_months, opening, lent // term_months) AS repaid,
        (opening * (annual_rate * 1_000_000_000)::HUGEINT + 6_000_000_000) // 12_000_000_000 AS interest
    FROM (
        SELECT *, unnest(generate_series(1, term_months)) AS number
        FROM stage_loans WHERE is_valid AND term_months <= 360
    )
)
SELECT loan_id, number AS installment_number, (origination_date + to_months(number::INTEGER))::DATE AS due_date,
    opening::BIGINT * 0.01 AS opening_balance, repaid::BIGINT * 0.01 AS principal_due,
    interest::BIGINT * 0.01 AS interest_due, (opening - repaid)::BIGINT * 0.01 AS closing_balance
FROM in_cents

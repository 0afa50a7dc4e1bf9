-- uses: delinquent_loans
SELECT row_number() OVER (ORDER BY days_overdue DESC, outstanding DESC NULLS LAST, loan_id) AS ranking, *,
    ((((outstanding * 100)::HUGEINT * 2_000_000_000 // (principal_amount::DECIMAL(28, 2) * 100)::HUGEINT + 1) // 2
        + 50_000) // 100_000)::DECIMAL(27, 0) * 0.01 AS outstanding_pct
FROM delinquent_loans
QUALIFY ranking <= 10

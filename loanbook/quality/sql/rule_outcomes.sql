-- uses: customer_rules, loan_rules, installment_rules, payment_rules
SELECT suite, split_part(rule, ' ', 1) AS check_name, split_part(rule, ' ', 2) AS column_name,
    coalesce(violations = 0, false) AS passed, rows_checked, violations
FROM (
    SELECT suite, rows_checked, unnest(map_keys(counts)) AS rule, unnest(map_values(counts)) AS violations
    FROM (FROM customer_rules UNION ALL FROM loan_rules UNION ALL FROM installment_rules UNION ALL FROM payment_rules)
)

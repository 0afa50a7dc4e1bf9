-- uses: rule_outcomes
SELECT * FROM rule_outcomes WHERE starts_with(suite, 'raw_')

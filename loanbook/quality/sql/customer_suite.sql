-- uses: rule_outcomes
SELECT * FROM rule_outcomes WHERE suite = 'customers'

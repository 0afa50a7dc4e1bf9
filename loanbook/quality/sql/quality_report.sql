-- uses: rule_outcomes, referential_integrity, temporal_consistency
SELECT *, '' AS sample_ids FROM rule_outcomes WHERE NOT starts_with(suite, 'raw_')
UNION ALL FROM referential_integrity
UNION ALL FROM temporal_consistency

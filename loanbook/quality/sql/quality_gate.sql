-- uses: quality_report
SELECT count(*) FILTER (is_rule AND passed) AS rules_passed, count(*) FILTER (is_rule AND NOT passed) AS rules_failed,
    count(*) FILTER (NOT is_rule AND passed) AS cross_checks_passed,
    count(*) FILTER (NOT is_rule AND NOT passed) AS cross_checks_failed,
    (NOT bool_and(passed))::BIGINT AS exit_status
FROM (SELECT passed, suite NOT IN ('integrity', 'temporal') AS is_rule FROM quality_report)

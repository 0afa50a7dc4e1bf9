-- uses: quality_report, later_quality_report
SELECT suite, check_name, column_name, earlier.violations AS violations_before, later.violations,
    earlier.violations / greatest(earlier.rows_checked, 1) AS rate_before,
    later.violations / greatest(later.rows_checked, 1) AS rate,
    CASE WHEN rate > rate_before THEN 'worse' WHEN rate < rate_before THEN 'better' ELSE 'same' END AS trend
FROM later_quality_report later JOIN quality_report earlier USING (suite, check_name, column_name)

-- uses: daily_disbursements, daily_collections, cohort_status
SELECT report_name, row_number() OVER (
        PARTITION BY report_name
        ORDER BY period NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, product_type NULLS FIRST, portfolio_status
    ) AS line_number, * EXCLUDE (report_name)
FROM (
    SELECT 'daily_disbursements', disbursement_date::VARCHAR, city, segment, product_type, NULL, loan_count, total_disbursed
    FROM daily_disbursements
    UNION ALL
    SELECT 'daily_collections', collection_date::VARCHAR, NULL, NULL, NULL, NULL, payment_count, total_collected
    FROM daily_collections
    UNION ALL
    SELECT 'cohort_status', cohort, NULL, segment, NULL, portfolio_status, loan_count, total_outstanding
    FROM cohort_status
) lines (report_name, period, city, segment, product_type, portfolio_status, item_count, amount)
ORDER BY report_name, line_number

-- uses: daily_disbursements, later_daily_disbursements
SELECT *, NOT EXISTS (
    FROM daily_disbursements earlier
    WHERE earlier.disbursement_date = later.disbursement_date AND earlier.segment = later.segment
        AND earlier.city IS NOT DISTINCT FROM later.city
        AND earlier.product_type IS NOT DISTINCT FROM later.product_type
        AND earlier.loan_count = later.loan_count AND earlier.total_disbursed = later.total_disbursed
        AND earlier.min_disbursed = later.min_disbursed AND earlier.max_disbursed = later.max_disbursed
) AS changed
FROM later_daily_disbursements later

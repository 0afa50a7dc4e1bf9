-- uses: regulatory_provisions
WITH assets AS (
    SELECT DISTINCT ON (collateral_id) loan_id, appraised_value
    FROM collateral_appraisals
    WHERE collateral_id IS NOT NULL AND appraised_value >= 0 AND appraised_on <= DATE '2025-09-30'
    ORDER BY appraised_on DESC, appraisal_id DESC
), covered AS (
    SELECT loan_id, days_past_due, (principal_outstanding + interest_outstanding)::DECIMAL(24, 2) AS exposure,
        count(*) FILTER (appraised_value > 0) AS asset_count, coalesce(sum(appraised_value), 0) AS collateral_value
    FROM regulatory_provisions LEFT JOIN assets USING (loan_id)
    GROUP BY ALL
)
SELECT DISTINCT ON (loan_id) loan_id, days_past_due, grade, exposure, asset_count, collateral_value,
    least(exposure, collateral_value) AS secured_exposure,
    round(secured_exposure * secured_rate + (exposure - secured_exposure) * unsecured_rate, 2) AS provision
FROM covered LEFT JOIN risk_grades ON min_days_late <= days_past_due
ORDER BY min_days_late DESC, rule_id DESC

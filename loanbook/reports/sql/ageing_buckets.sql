-- uses: installment_arrears, stage_loans
WITH owed AS (
    SELECT *, max(days_late) OVER (PARTITION BY loan_id) AS worst
    FROM installment_arrears JOIN stage_loans USING (loan_id)
    WHERE unpaid > 0 AND is_valid AND loan_status <> 'CLOSED'
), buckets AS (
    SELECT product_type,
        ['current', '1_30', '31_60', '61_90', 'over_90'][least((worst + 29) // 30, 4) + 1] AS bucket,
        count(DISTINCT loan_id) AS loan_count, count(*) AS installment_count,
        sum(unpaid) AS unpaid, sum(if(days_late > 0, unpaid, 0)) AS overdue
    FROM owed GROUP BY ALL
)
SELECT *, unpaid / sum(unpaid) OVER (PARTITION BY product_type) AS product_share FROM buckets

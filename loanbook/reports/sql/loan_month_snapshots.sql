-- uses: stage_loans, installment_arrears, month_ends
WITH standing AS (
    SELECT loan_id, month_end,
        greatest(month_end - min(due_date) FILTER (is_open), 0) AS days_past_due,
        count(*) FILTER (is_open AND due_date < month_end) AS overdue_installments,
        count(*) FILTER (is_open) = 0 AND count(*) FILTER (installment_number >= term_months) > 0 AS is_repaid
    FROM (
        SELECT *, installment_id IS NOT NULL AND coalesce(settled_date > month_end, true) AS is_open
        FROM stage_loans JOIN month_ends ON month_end >= origination_date
        LEFT JOIN installment_arrears USING (loan_id)
        WHERE is_valid
    )
    GROUP BY loan_id, month_end
)
SELECT loan_id, month_end,
    if(is_repaid, 'repaid',
        ['current', '1_30', '31_60', '61_90', 'over_90'][least((days_past_due + 29) // 30, 4) + 1]) AS state,
    days_past_due, overdue_installments
FROM standing
QUALIFY coalesce(month_end <= min(month_end) FILTER (is_repaid) OVER (PARTITION BY loan_id), true)

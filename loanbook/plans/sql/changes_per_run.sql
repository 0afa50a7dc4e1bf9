-- uses: customers_per_run, loans_per_run, installments_per_run
-- Every row of a later run, compared cell by cell with the opening run. Lists keep nulls apart.
WITH cells AS (
    UNPIVOT (
        SELECT 'customers' AS entity, run, customer_id AS row_id,
            [COLUMNS(* EXCLUDE (run, customer_id, loaded_at))::VARCHAR] AS '\0'
        FROM customers_per_run
    ) ON COLUMNS(* EXCLUDE (entity, run, row_id))
    UNION ALL
    UNPIVOT (
        SELECT 'loans' AS entity, run, loan_id AS row_id,
            [COLUMNS(* EXCLUDE (run, loan_id, loaded_at))::VARCHAR] AS '\0'
        FROM loans_per_run
    ) ON COLUMNS(* EXCLUDE (entity, run, row_id))
    UNION ALL
    UNPIVOT (
        SELECT 'installments' AS entity, run, installment_id AS row_id,
            [COLUMNS(* EXCLUDE (run, installment_id, loaded_at))::VARCHAR] AS '\0'
        FROM installments_per_run
    ) ON COLUMNS(* EXCLUDE (entity, run, row_id))
)
SELECT later.run, entity, row_id,
    CASE
        WHEN count(opening.run) = 0 THEN 'inserted'
        WHEN bool_or(later.value[1] IS DISTINCT FROM opening.value[1]) THEN 'changed'
        ELSE 'unchanged'
    END AS action,
    coalesce(string_agg(name, ',' ORDER BY list_position([
        'full_name', 'city', 'segment', 'monthly_income', 'created_at',
        'customer_id', 'origination_date', 'principal_amount', 'annual_rate', 'term_months',
        'loan_status', 'product_type', 'loan_cohort',
        'loan_id', 'installment_number', 'due_date', 'principal_due', 'interest_due',
        'installment_status', 'total_due', 'is_valid'], name))
        FILTER (opening.run IS NOT NULL AND later.value[1] IS DISTINCT FROM opening.value[1]), '') AS changed_columns
FROM (FROM cells WHERE run <> 'opening') later
LEFT JOIN (FROM cells WHERE run = 'opening') opening USING (entity, row_id, name)
GROUP BY later.run, entity, row_id

-- uses: orphan_rows
SELECT 'integrity' AS suite, check_name, column_name, count(row_id) = 0 AS passed, rows_checked,
    count(row_id) AS violations, coalesce(array_to_string(min(row_id, 10), ','), '') AS sample_ids
FROM (
    SELECT 'payments_to_loans', 'loan_id', count(*) FROM stage_payments
    UNION ALL SELECT 'payments_to_installments', 'installment_id', count(*) FROM stage_payments
    UNION ALL SELECT 'installments_to_loans', 'loan_id', count(*) FROM stage_installments
) checks (check_name, column_name, rows_checked)
LEFT JOIN orphan_rows ON link = check_name
GROUP BY check_name, column_name, rows_checked

-- The staged rows of three inputs: the opening delivery, the next one, and both together.
WITH delivered AS (
    SELECT unnest(['opening', 'both']) AS run, * FROM raw_installments
    UNION ALL
    SELECT unnest(['next', 'both']), * FROM installment_updates
), loans_so_far AS (
    SELECT unnest(['opening', 'next', 'both']) AS run, * FROM raw_loans
    UNION ALL
    SELECT unnest(['next', 'both']), * FROM loan_updates
), tidy AS (
    SELECT * REPLACE (
        upper(regexp_replace(installment_status, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
            AS installment_status)
    FROM (
        SELECT DISTINCT ON (run, installment_id) * FROM delivered
        WHERE installment_id IS NOT NULL AND EXISTS (
            FROM loans_so_far loan
            WHERE loan.run = delivered.run AND loan.loan_id = delivered.loan_id
                AND term_months >= installment_number AND origination_date <= due_date)
        ORDER BY due_date, loan_id, installment_number, principal_due, interest_due, installment_status
    )
)
SELECT *, (principal_due::DECIMAL(19, 2) + interest_due)::DECIMAL(19, 2) AS total_due,
    installment_number > 0 AND principal_due > 0 AND interest_due >= 0
        AND installment_status IN ('PAID', 'PARTIAL', 'LATE', 'DUE') AS is_valid,
    if(run = 'opening', TIMESTAMPTZ '2025-10-01 00:00:00Z', TIMESTAMPTZ '2025-11-01 00:00:00Z') AS loaded_at
FROM tidy

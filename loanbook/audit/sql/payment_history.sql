-- uses: loadable_payments
WITH per_load AS (
    SELECT DISTINCT ON (payment_id, loaded_at) *,
        struct_pack(loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status) AS content
    FROM loadable_payments
    WHERE payment_id IS NOT NULL
    ORDER BY loan_id, installment_id, payment_date, payment_amount, payment_channel, payment_status
), changes AS (
    FROM per_load QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY payment_id ORDER BY loaded_at)
)
SELECT payment_id, row_number() OVER versions AS version_number, content.*,
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY payment_id ORDER BY loaded_at)

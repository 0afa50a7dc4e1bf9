WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(payment_date, ' '), '(19|[2-9]\d)\d\d-\d\d-\d\d')
            THEN try_cast(payment_date AS DATE) END AS typed_date,
        CASE WHEN regexp_full_match(trim(payment_amount, ' '), '-?\d{1,16}(\.\d\d?)?')
            THEN try_cast(payment_amount AS DECIMAL(18, 2)) END AS typed_amount
    FROM payment_inbox
)
SELECT *, concat_ws(',',
    CASE WHEN trim(payment_date, ' ') <> '' AND typed_date IS NULL THEN 'bad_payment_date' END,
    CASE WHEN trim(payment_amount, ' ') <> '' AND typed_amount IS NULL THEN 'bad_payment_amount' END) AS reason
FROM typed

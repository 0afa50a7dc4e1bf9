-- uses: loadable_payments
WITH offered AS (
    SELECT *, date_trunc('quarter', timezone('UTC', loaded_at))::DATE AS load_quarter FROM loadable_payments
), loads AS (
    SELECT load_quarter, count(*) AS offered_rows, count(*) - count(payment_id) AS keyless_rows,
        keyless_rows = 0 AS committed
    FROM offered GROUP BY load_quarter
), table_after_each AS (
    SELECT DISTINCT ON (loads.load_quarter, payment_id) loads.load_quarter, payment_amount
    FROM loads JOIN offered ON offered.load_quarter <= loads.load_quarter
    WHERE offered.load_quarter IN (SELECT load_quarter FROM loads WHERE committed)
    ORDER BY loaded_at DESC, loan_id, installment_id, payment_date, payment_amount
)
SELECT loads.*, count(payment_amount) AS staged_rows, coalesce(sum(payment_amount), 0) AS staged_amount
FROM loads LEFT JOIN table_after_each USING (load_quarter)
GROUP BY ALL

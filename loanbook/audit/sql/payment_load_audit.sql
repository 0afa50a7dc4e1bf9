-- uses: loadable_payments
WITH offered AS (
    SELECT timezone('UTC', loaded_at)::DATE AS load_date, count(*) AS offered_rows
    FROM raw_payments WHERE epoch_us(loaded_at) > 0 GROUP BY ALL
), accepted AS (
    SELECT payment_id, loaded_at, timezone('UTC', loaded_at)::DATE AS load_date,
        dense_rank() OVER (PARTITION BY payment_id ORDER BY load_date) = 1 AS is_new
    FROM loadable_payments WHERE payment_id IS NOT NULL
), days AS (
    SELECT load_date, offered_rows, count(payment_id) AS accepted_rows,
        count(DISTINCT payment_id) FILTER (is_new) AS inserted,
        count(DISTINCT payment_id) FILTER (NOT is_new) AS updated, max(loaded_at) AS latest
    FROM offered LEFT JOIN accepted USING (load_date) GROUP BY ALL
)
SELECT * EXCLUDE (latest), (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS staged_rows,
    coalesce(max(latest) OVER (ORDER BY load_date), to_timestamp(0)) AS high_water_mark
FROM days

-- uses: status_events
SELECT DISTINCT ON (payment_id) payment_id, confirmed_at, loaded_at AS reversed_at, payment_amount AS reversed_amount,
    (epoch_us(loaded_at) - epoch_us(confirmed_at)) // 3_600_000_000 AS hours_to_reversal
FROM status_events
JOIN (
    SELECT payment_id, min(loaded_at) AS confirmed_at FROM status_events WHERE payment_status = 'CONFIRMED' GROUP BY ALL
) USING (payment_id)
WHERE payment_status = 'REVERSED' AND loaded_at > confirmed_at
ORDER BY loaded_at, payment_amount DESC

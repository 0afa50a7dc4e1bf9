-- uses: status_events
WITH pending AS (
    SELECT payment_id, min(loaded_at) AS pending_since FROM status_events WHERE payment_status = 'PENDING' GROUP BY ALL
), spells AS (
    SELECT DISTINCT ON (pending.payment_id) pending.*, loaded_at AS resolved_at,
        coalesce(payment_status, 'PENDING') AS outcome
    FROM pending LEFT JOIN status_events ending ON ending.payment_id = pending.payment_id
        AND loaded_at >= pending_since AND payment_status IN ('CONFIRMED', 'REVERSED')
    ORDER BY loaded_at, payment_status
)
FROM spells
WHERE coalesce(resolved_at, (SELECT max(loaded_at) FROM status_events)) > pending_since + INTERVAL 72 HOUR

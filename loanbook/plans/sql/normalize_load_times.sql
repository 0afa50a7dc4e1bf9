-- Tries the offsets in force two days before and two days after each wall-clock time.
WITH parsed AS (
    SELECT line_id, payment_id,
        CASE WHEN sent_at >= '1970' AND regexp_full_match(sent_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(sent_at AS TIMESTAMP) END AS wall,
        CASE WHEN sent_zone = 'UTC' OR sent_zone IN (
            SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
            THEN sent_zone END AS zone
    FROM payment_inbox
), readings AS (
    SELECT *,
        timezone(zone, wall - INTERVAL 48 HOUR) + INTERVAL 48 HOUR AS by_old_offset,
        timezone(zone, wall + INTERVAL 48 HOUR) - INTERVAL 48 HOUR AS by_new_offset,
        timezone(zone, by_old_offset) = wall AS old_fits,
        timezone(zone, by_new_offset) = wall AS new_fits
    FROM parsed
)
SELECT line_id, payment_id, if(new_fits AND NOT old_fits, by_new_offset, by_old_offset) AS sent_utc,
    CASE
        WHEN old_fits IS NULL THEN 'invalid'
        WHEN NOT old_fits AND NOT new_fits THEN 'skipped'
        WHEN old_fits AND new_fits AND by_old_offset <> by_new_offset THEN 'ambiguous'
        ELSE 'ok'
    END AS time_status
FROM readings

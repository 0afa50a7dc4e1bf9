-- uses: raw_rows_with_reason
SELECT entity, row_id, reason, count(*) AS row_count
FROM raw_rows_with_reason
WHERE reason IS NOT NULL
GROUP BY ALL

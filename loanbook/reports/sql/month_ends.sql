SELECT last_day(month::DATE) AS month_end
FROM generate_series(DATE '2023-04-01', DATE '2025-09-01', INTERVAL 1 MONTH) months (month)

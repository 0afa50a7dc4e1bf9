-- uses: customers_per_run
SELECT DISTINCT ON (customer_id) * EXCLUDE (run) FROM customers_per_run
WHERE run <> 'both'
ORDER BY loaded_at DESC

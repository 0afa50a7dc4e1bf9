-- uses: customers_per_run
SELECT * EXCLUDE (run) FROM customers_per_run WHERE run = 'opening'

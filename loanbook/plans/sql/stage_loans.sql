-- uses: loans_per_run
SELECT * EXCLUDE (run) FROM loans_per_run WHERE run = 'opening'

-- uses: changes_per_run
SELECT * EXCLUDE (run) FROM changes_per_run WHERE run = 'next'

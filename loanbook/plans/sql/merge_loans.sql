-- uses: loans_per_run
SELECT DISTINCT ON (loan_id) * EXCLUDE (run) FROM loans_per_run
WHERE run <> 'both'
ORDER BY loaded_at DESC

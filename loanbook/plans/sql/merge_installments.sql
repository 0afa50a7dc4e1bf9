-- uses: installments_per_run
SELECT DISTINCT ON (installment_id) * EXCLUDE (run) FROM installments_per_run
WHERE run <> 'both'
ORDER BY loaded_at DESC

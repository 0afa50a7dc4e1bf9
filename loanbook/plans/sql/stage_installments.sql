-- uses: installments_per_run
SELECT * EXCLUDE (run) FROM installments_per_run WHERE run = 'opening'

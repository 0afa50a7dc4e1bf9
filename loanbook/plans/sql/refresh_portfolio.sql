-- uses: daily_disbursements, daily_collections, cohort_status, top_delinquent_loans
SELECT object_name, row_count, coalesce(amount, 0) AS total_amount
FROM (
    SELECT 'stage_customers', count(*), sum(monthly_income) FROM stage_customers
    UNION ALL SELECT 'stage_loans', count(*), sum(principal_amount) FROM stage_loans
    UNION ALL SELECT 'stage_installments', count(*), sum(total_due) FROM stage_installments
    UNION ALL SELECT 'stage_payments', count(*), sum(payment_amount) FROM stage_payments
    UNION ALL SELECT 'daily_disbursements', count(*), sum(total_disbursed) FROM daily_disbursements
    UNION ALL SELECT 'daily_collections', count(*), sum(total_collected) FROM daily_collections
    UNION ALL SELECT 'cohort_status', count(*), sum(total_outstanding) FROM cohort_status
    UNION ALL SELECT 'top_delinquent_loans', count(*), sum(outstanding) FROM top_delinquent_loans
) totals (object_name, row_count, amount)

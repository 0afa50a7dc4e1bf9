-- uses: stage_loans, stage_installments
WITH conditions (entity, row_id, tested) AS (
    SELECT 'customers', customer_id, unnest([
        {name: 'monthly_income', holds: monthly_income > 0},
        {name: 'created_at', holds: created_at = created_at},
        {name: 'segment', holds: segment IN ('Mass Market', 'Premium', 'SME')}])
    FROM (
        SELECT DISTINCT ON (customer_id) * FROM raw_customers
        WHERE customer_id IS NOT NULL
        ORDER BY created_at DESC NULLS LAST, full_name, city, segment, monthly_income
    )
    UNION ALL
    SELECT 'loans', loan_id, unnest([
        {name: 'customer_id', holds: customer_id = customer_id},
        {name: 'origination_date', holds: origination_date = origination_date},
        {name: 'principal_amount', holds: principal_amount > 0},
        {name: 'annual_rate', holds: annual_rate BETWEEN 0.01 AND 0.99},
        {name: 'term_months', holds: term_months > 0},
        {name: 'loan_status', holds: loan_status IN ('ACTIVE', 'CLOSED', 'DEFAULT')}])
    FROM stage_loans
    UNION ALL
    SELECT 'installments', installment_id, unnest([
        {name: 'installment_number', holds: installment_number > 0},
        {name: 'principal_due', holds: principal_due > 0},
        {name: 'interest_due', holds: interest_due >= 0},
        {name: 'installment_status', holds: installment_status IN ('PAID', 'PARTIAL', 'LATE', 'DUE')}])
    FROM stage_installments
)
SELECT entity, row_id, tested.name AS column_name, if(tested.holds IS NULL, 'missing', 'bad_value') AS reason
FROM conditions
WHERE tested.holds IS NOT TRUE

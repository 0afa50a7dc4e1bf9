-- uses: disbursed_loans
SELECT concat_ws(',',
        if(grouping(loan_cohort) = 0, 'cohort', NULL), if(grouping(city) = 0, 'city', NULL),
        if(grouping(segment) = 0, 'segment', NULL), if(grouping(product_type) = 0, 'product_type', NULL)) AS grouped_by,
    loan_cohort AS cohort, city, segment, product_type,
    count(*) AS loan_count, count(DISTINCT customer_id) AS customer_count, sum(principal_amount) AS total_disbursed,
    sum(annual_rate::DOUBLE * principal_amount) / total_disbursed AS avg_rate,
    sum(term_months::DOUBLE * principal_amount) / total_disbursed AS avg_term
FROM disbursed_loans
GROUP BY CUBE (loan_cohort, city, segment, product_type)
HAVING count(*) > 0

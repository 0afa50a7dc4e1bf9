-- uses: stage_customers
SELECT city, customer_count, first(city) OVER place AS usual_city, first(customer_count) OVER place AS usual_count
FROM (SELECT city, count(*) AS customer_count FROM stage_customers WHERE city <> '' GROUP BY city)
WINDOW place AS (PARTITION BY lower(strip_accents(city)) ORDER BY customer_count DESC, city)
QUALIFY city <> usual_city

-- The customer dimension after the arrivals are merged in.
-- uses: dim_customer
WITH arriving AS (
    SELECT COLUMNS('^customer_(first_name|last_name|age|email)$') AS "\1",
           coalesce(COLUMNS('^customer_(country|postal_code)$'), '') AS "\1"
    FROM sale_arrivals
), merged AS (
    SELECT first_name, last_name, email, max(COLUMNS('^(customer_key|age|country|postal_code|stored)$'))
    FROM (SELECT *, (age, country, postal_code) AS stored FROM dim_customer UNION ALL BY NAME FROM arriving)
    GROUP BY ALL
)
SELECT coalesce(customer_key, rank() OVER (ORDER BY customer_key, email, first_name, last_name)) AS customer_key,
       first_name, last_name, age, email, country, postal_code,
       CASE WHEN merged.customer_key IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM (age, country, postal_code) THEN 'updated' ELSE 'unchanged' END AS change
FROM merged

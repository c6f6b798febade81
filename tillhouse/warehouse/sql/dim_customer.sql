-- The merged customers whose pet exists.
-- uses: merged_customers, dim_pet
SELECT rank() OVER (ORDER BY customer_email, customer_first_name, customer_last_name) AS customer_key,
       customer_first_name AS first_name, customer_last_name AS last_name, age, customer_email AS email,
       country, postal_code, pet_key
FROM merged_customers NATURAL JOIN dim_pet

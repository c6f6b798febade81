-- The distinct pets.
-- uses: conformed_feed
SELECT rank() OVER (ORDER BY customer_pet_type, customer_pet_breed, customer_pet_name) AS pet_key,
       COLUMNS('^customer_(pet_.*)$') AS "\1"
FROM conformed_feed
GROUP BY customer_pet_type, customer_pet_name, customer_pet_breed

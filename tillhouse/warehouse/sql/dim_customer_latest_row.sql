-- Each customer's latest row.
-- uses: dated_feed
SELECT dense_rank() OVER (ORDER BY customer_email, customer_first_name, customer_last_name) AS customer_key,
       COLUMNS('^customer_(first_name|last_name|email)$') AS "\1",
       COLUMNS('^customer_(age|country|postal_code|pet_.*)$') AS "\1", sale_day AS last_sale_date
FROM dated_feed
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_first_name, customer_last_name, customer_email
    ORDER BY sale_day DESC, customer_age DESC, customer_country DESC, customer_postal_code DESC,
             customer_pet_type DESC, customer_pet_name DESC, customer_pet_breed DESC
)

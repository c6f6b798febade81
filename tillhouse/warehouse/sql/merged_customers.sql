-- Column-wise maxima per customer, whether or not they name a pet that exists.
-- uses: conformed_feed
SELECT customer_first_name, customer_last_name, customer_email,
       max(COLUMNS('^customer_(age|country|postal_code|pet_.*)$')) AS "\1"
FROM conformed_feed
GROUP BY ALL

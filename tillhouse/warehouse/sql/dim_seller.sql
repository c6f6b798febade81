-- Column-wise maxima per seller.
-- uses: conformed_feed
SELECT rank() OVER (ORDER BY seller_email, seller_first_name, seller_last_name) AS seller_key,
       max(COLUMNS('^seller_(.*)$')) AS "\1"
FROM conformed_feed
GROUP BY seller_first_name, seller_last_name, seller_email

-- Column-wise maxima per store.
-- uses: conformed_feed
SELECT rank() OVER (ORDER BY store_name, store_city, store_country) AS store_key,
       max(COLUMNS('^store_(.*)$')) AS "\1"
FROM conformed_feed
GROUP BY store_name, store_city, store_country

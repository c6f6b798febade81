-- Each product's greatest positive price per day.
-- uses: dated_feed
SELECT product_name, product_brand, sale_day AS price_day, max(product_price) AS price
FROM dated_feed
WHERE sale_day IS NOT NULL AND product_price > 0
GROUP BY ALL

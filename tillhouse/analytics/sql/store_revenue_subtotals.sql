-- Revenue, orders and customers per store, city and country, and in total.
-- uses: described_sales
SELECT CASE WHEN store_country IS NULL THEN 'total' WHEN store_city IS NULL THEN 'country'
            WHEN store_name IS NULL THEN 'city' ELSE 'store' END AS level, *
FROM (
    SELECT store.country AS store_country, store.city AS store_city, store.name AS store_name,
           sum(amount)::DOUBLE AS revenue, count(*) AS order_count, count(DISTINCT buyer.customer_key) AS customer_count
    FROM described_sales
    GROUP BY ROLLUP (store_country, store_city, store_name)
)
WHERE order_count > 0

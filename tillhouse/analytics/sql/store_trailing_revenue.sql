-- Each store's daily revenue next to its last 28 days.
-- uses: described_sales
SELECT store.name AS store_name, store.city AS store_city, store.country AS store_country, sale_day,
       sum(amount)::DOUBLE AS day_revenue, (sum(sum(amount)) OVER span)::DOUBLE AS revenue_28d,
       (sum(count(*)) OVER span)::BIGINT AS orders_28d
FROM described_sales
GROUP BY store, sale_day
WINDOW span AS (PARTITION BY store.store_key ORDER BY sale_day RANGE INTERVAL 27 DAYS PRECEDING)

-- The store mart.
-- uses: described_sales
SELECT store.name AS store_name, store.city AS store_city, store.state AS store_state, store.country AS store_country,
       sum(amount)::DOUBLE AS total_revenue, count(*) AS order_count, total_revenue / order_count AS avg_check,
       rank() OVER (ORDER BY sum(amount) DESC, store.name, store.city, store.country) AS revenue_rank
FROM described_sales
GROUP BY store

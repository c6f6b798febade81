-- The seller mart.
-- uses: described_sales
SELECT seller.first_name, seller.last_name, seller.email, seller.country AS seller_country,
       sum(amount)::DOUBLE AS total_revenue, count(*) AS order_count, total_revenue / order_count AS avg_check,
       count(DISTINCT buyer.customer_key) AS customer_count,
       rank() OVER (PARTITION BY seller.country ORDER BY sum(amount) DESC, seller.seller_key) AS country_rank
FROM described_sales
GROUP BY seller

-- The 15 customer countries with the most revenue.
-- uses: described_sales
SELECT buyer.country AS customer_country, count(DISTINCT buyer.customer_key) AS customer_count,
       sum(amount)::DOUBLE AS country_revenue
FROM described_sales
GROUP BY ALL
ORDER BY country_revenue DESC NULLS LAST, customer_country LIMIT 15

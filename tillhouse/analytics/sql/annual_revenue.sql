-- Revenue and orders per year.
-- uses: described_sales
SELECT year(sale_day)::INT AS year, sum(amount)::DOUBLE AS annual_revenue, count(*) AS annual_orders
FROM described_sales
GROUP BY ALL
ORDER BY ALL

-- The time mart.
-- uses: described_sales
SELECT year, month, (month + 2) // 3 AS quarter, sum(amount)::DOUBLE AS monthly_revenue, count(*) AS order_count,
       monthly_revenue / order_count AS avg_order_size,
       (sum(sum(amount)) OVER (PARTITION BY year ORDER BY month))::DOUBLE AS cumulative_revenue_ytd
FROM (SELECT year(sale_day)::INT AS year, month(sale_day)::INT AS month, amount FROM described_sales)
GROUP BY year, month

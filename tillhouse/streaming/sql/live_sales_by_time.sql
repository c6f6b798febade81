-- The time mart of all messages.
-- uses: dated_messages
SELECT year, month, (month + 2) // 3 AS quarter, sum(sale_total_price)::DOUBLE AS monthly_revenue,
       count(*) AS order_count, monthly_revenue / order_count AS avg_order_size,
       (sum(sum(sale_total_price)) OVER (PARTITION BY year ORDER BY month))::DOUBLE AS cumulative_revenue_ytd
FROM (SELECT year(sale_day)::INT AS year, month(sale_day)::INT AS month, sale_total_price FROM dated_messages)
WHERE year IS NOT NULL
GROUP BY year, month

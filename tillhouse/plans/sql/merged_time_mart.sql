-- The time mart after the arrivals are folded in.
-- uses: described_sales, usable_messages
SELECT year, month, (month + 2) // 3 AS quarter, sum(amount)::DOUBLE AS monthly_revenue, count(*) AS order_count,
       monthly_revenue / order_count AS avg_order_size,
       (sum(sum(amount)) OVER (PARTITION BY year ORDER BY month))::DOUBLE AS cumulative_revenue_ytd,
       count(message_id) AS added_orders
FROM (
    SELECT year(sale_day)::INT AS year, month(sale_day)::INT AS month, amount, NULL AS message_id FROM described_sales
    UNION ALL SELECT year(sale_day)::INT, month(sale_day)::INT, sale_total_price, message_id FROM usable_messages
)
GROUP BY year, month

-- Products, revenue and mean units per rating band; the labels run from high to very low.
-- uses: report_product_quality
SELECT ['Высокий (4-5)', 'Средний (3-4)', 'Низкий (2-3)', 'Очень низкий (<2)'][
           5 - least(greatest(floor(product_rating), 1), 4)::INT
       ] AS rating_group,
       count(*) AS product_count, sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS group_revenue,
       sum(total_sales_volume) / count(total_sales_volume) AS avg_sales_volume
FROM report_product_quality
GROUP BY ALL
ORDER BY ALL

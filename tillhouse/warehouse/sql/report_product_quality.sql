-- The quality mart.
-- uses: report_sales_by_product
SELECT product_name, product_category, product_brand, avg_rating AS product_rating, total_reviews AS product_reviews,
       total_quantity_sold AS total_sales_volume, total_revenue,
       rank() OVER (ORDER BY avg_rating DESC, revenue_rank) AS quality_rank
FROM report_sales_by_product

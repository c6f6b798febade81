-- The ten products with the most revenue.
-- uses: report_sales_by_product
SELECT * EXCLUDE (product_brand, avg_rating, total_reviews, revenue_rank)
FROM report_sales_by_product WHERE revenue_rank <= 10 ORDER BY revenue_rank

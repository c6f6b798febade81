-- Pearson's coefficients of rating with units and with revenue, per category.
-- uses: report_product_quality
SELECT product_category, count(*) AS product_count,
       CASE WHEN count(DISTINCT product_rating) > 1 AND count(DISTINCT total_sales_volume) > 1
            THEN corr(product_rating, total_sales_volume) END AS volume_correlation,
       CASE WHEN count(DISTINCT product_rating) > 1 AND count(DISTINCT total_revenue) > 1
            THEN corr(product_rating, total_revenue) END AS revenue_correlation
FROM report_product_quality
WHERE product_rating > 0 AND total_sales_volume IS NOT NULL AND total_revenue IS NOT NULL
GROUP BY ALL

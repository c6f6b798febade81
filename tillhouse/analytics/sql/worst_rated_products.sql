-- The ten worst-rated products sold.
-- uses: report_product_quality
SELECT * EXCLUDE (product_reviews, total_revenue, quality_rank)
FROM report_product_quality ORDER BY product_rating NULLS LAST, product_name, product_brand LIMIT 10

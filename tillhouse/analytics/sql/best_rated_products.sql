-- The ten best-rated products sold.
-- uses: report_product_quality
SELECT * EXCLUDE (product_reviews, quality_rank)
FROM report_product_quality ORDER BY product_rating DESC NULLS LAST, product_name, product_brand LIMIT 10

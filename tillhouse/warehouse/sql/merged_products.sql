-- Column-wise maxima per product, whether or not they name a category that exists.
-- uses: conformed_feed
SELECT product_name, product_brand, max(product_category) AS category_name, max(pet_category) AS pet_category,
       max(COLUMNS('^product_(price|weight|color|size|material|description|rating|reviews|.*_date)$')) AS "\1"
FROM conformed_feed
GROUP BY ALL

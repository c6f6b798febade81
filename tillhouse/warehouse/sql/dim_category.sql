-- The distinct pairs of product and pet category.
-- uses: conformed_feed
SELECT rank() OVER (ORDER BY product_category, pet_category) AS category_key,
       product_category AS category_name, pet_category
FROM conformed_feed
GROUP BY product_category, pet_category

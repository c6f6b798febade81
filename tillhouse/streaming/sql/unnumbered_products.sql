-- The live products without their keys, which depend on the order of arrival.
-- uses: merged_products
SELECT product_name AS name, product_brand AS brand, category_name, pet_category, price, rating, reviews, description
FROM merged_products

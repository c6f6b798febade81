-- The merged products whose category exists.
-- uses: merged_products, dim_category
SELECT rank() OVER (ORDER BY product_name, product_brand) AS product_key,
       * EXCLUDE (category_name, pet_category) RENAME (product_name AS name, product_brand AS brand)
FROM merged_products NATURAL JOIN dim_category

-- Every product with its category.
-- uses: dim_product
SELECT name, brand, category_name, pet_category FROM dim_product NATURAL JOIN dim_category

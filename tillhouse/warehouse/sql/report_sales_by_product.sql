-- The product mart.
-- uses: described_sales
SELECT product.name AS product_name, category.category_name AS product_category, category.pet_category,
       product.brand AS product_brand, sum(amount)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity_sold, product.rating AS avg_rating, product.reviews AS total_reviews,
       rank() OVER (ORDER BY sum(amount) DESC, product.name, product.brand) AS revenue_rank
FROM described_sales
GROUP BY product, category

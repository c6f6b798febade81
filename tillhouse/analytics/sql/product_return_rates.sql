-- Units sold and returned per product.
-- uses: described_sales
SELECT product.name AS product_name, product.brand AS product_brand, category.category_name AS product_category,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       coalesce(-sum(amount) FILTER (amount < 0), 0)::DOUBLE AS refunds,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM described_sales
GROUP BY product, category

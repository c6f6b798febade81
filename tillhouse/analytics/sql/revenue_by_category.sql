-- Revenue and units per product category.
-- uses: described_sales
SELECT category.category_name AS product_category, sum(amount)::DOUBLE AS category_revenue,
       sum(quantity)::BIGINT AS category_qty
FROM described_sales
GROUP BY ALL

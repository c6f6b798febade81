-- The supplier mart.
-- uses: described_sales
SELECT *, rank() OVER (ORDER BY total_revenue DESC, supplier_name, supplier_country, main_category) AS revenue_rank
FROM (
    SELECT vendor.name AS supplier_name, vendor.country AS supplier_country, category.category_name AS main_category,
           sum(amount)::DOUBLE AS total_revenue,
           sum(product.price::DECIMAL(24, 9))::DOUBLE / count(product.price) AS avg_product_price,
           count(DISTINCT [product.name, product.brand]) AS product_count
    FROM described_sales
    GROUP BY ALL
)

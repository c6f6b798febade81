-- The number of rows of each answer in the check suite.
-- uses: source_row_counts, table_sizes, customer_pet_links, product_category_links, top_products
-- uses: revenue_by_category, top_customers, customers_by_country, monthly_trend, annual_revenue, top_stores
-- uses: stores_by_country, top_suppliers, suppliers_by_country, best_rated_products, worst_rated_products
-- uses: sales_by_rating_band
SELECT 'source_row_counts' AS query_name, count(*) AS row_count FROM source_row_counts
UNION ALL SELECT 'table_sizes', count(*) FROM table_sizes
UNION ALL SELECT 'customer_pet_links', count(*) FROM customer_pet_links
UNION ALL SELECT 'product_category_links', count(*) FROM product_category_links
UNION ALL SELECT 'top_products', count(*) FROM top_products
UNION ALL SELECT 'revenue_by_category', count(*) FROM revenue_by_category
UNION ALL SELECT 'top_customers', count(*) FROM top_customers
UNION ALL SELECT 'customers_by_country', count(*) FROM customers_by_country
UNION ALL SELECT 'monthly_trend', count(*) FROM monthly_trend
UNION ALL SELECT 'annual_revenue', count(*) FROM annual_revenue
UNION ALL SELECT 'top_stores', count(*) FROM top_stores
UNION ALL SELECT 'stores_by_country', count(*) FROM stores_by_country
UNION ALL SELECT 'top_suppliers', count(*) FROM top_suppliers
UNION ALL SELECT 'suppliers_by_country', count(*) FROM suppliers_by_country
UNION ALL SELECT 'best_rated_products', count(*) FROM best_rated_products
UNION ALL SELECT 'worst_rated_products', count(*) FROM worst_rated_products
UNION ALL SELECT 'sales_by_rating_band', count(*) FROM sales_by_rating_band

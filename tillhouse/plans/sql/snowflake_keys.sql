-- Rows, distinct keys and greatest key of each snowflake table.
-- uses: dim_date, described_sales
SELECT table_name, count(present) AS row_count, count(DISTINCT key) AS key_count, max(key) AS max_key
FROM (VALUES ('dim_date'), ('dim_pet'), ('dim_category'), ('dim_customer'), ('dim_seller'), ('dim_product'),
             ('dim_store'), ('dim_supplier'), ('fact_sales')) listed(table_name)
LEFT JOIN (
    SELECT 'dim_date' AS table_name, true AS present, date_key AS key FROM dim_date
    UNION ALL SELECT 'dim_pet', true, pet_key FROM dim_pet
    UNION ALL SELECT 'dim_category', true, category_key FROM dim_category
    UNION ALL SELECT 'dim_customer', true, customer_key FROM dim_customer
    UNION ALL SELECT 'dim_seller', true, seller_key FROM dim_seller
    UNION ALL SELECT 'dim_product', true, product_key FROM dim_product
    UNION ALL SELECT 'dim_store', true, store_key FROM dim_store
    UNION ALL SELECT 'dim_supplier', true, supplier_key FROM dim_supplier
    UNION ALL SELECT 'fact_sales', true, row_number() OVER () FROM described_sales
) USING (table_name)
GROUP BY table_name

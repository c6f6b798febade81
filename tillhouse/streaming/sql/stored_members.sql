-- The key of each stored member, with its parts in numbering order.
-- uses: dim_customer, dim_seller, dim_product, dim_store, dim_supplier
SELECT 'customer_key' AS dimension, [email, first_name, last_name] AS member, customer_key AS key FROM dim_customer
UNION ALL SELECT 'seller_key', [email, first_name, last_name], seller_key FROM dim_seller
UNION ALL SELECT 'product_key', [name, brand], product_key FROM dim_product
UNION ALL SELECT 'store_key', [name, city, country], store_key FROM dim_store
UNION ALL SELECT 'supplier_key', [name, email], supplier_key FROM dim_supplier

-- Each feed row's natural key in each dimension.
-- uses: conformed_feed
UNPIVOT (
    SELECT source, [customer_first_name, customer_last_name, customer_email] AS customer,
           [seller_first_name, seller_last_name, seller_email] AS seller, [product_name, product_brand] AS product,
           [store_name, store_city, store_country] AS store, [supplier_name, supplier_email] AS supplier,
           [customer_pet_type, customer_pet_name, customer_pet_breed] AS pet,
           [product_category, pet_category] AS category
    FROM conformed_feed
) ON COLUMNS(* EXCLUDE source) INTO NAME dimension VALUE member

-- The member that each message names in each dimension, with its parts in numbering order.
-- uses: distinct_messages
UNPIVOT (
    SELECT message_id, [customer_email, customer_first_name, customer_last_name] AS customer_key,
           [seller_email, seller_first_name, seller_last_name] AS seller_key,
           [coalesce(product_name, ''), coalesce(product_brand, '')] AS product_key,
           [coalesce(store_name, ''), coalesce(store_city, ''), coalesce(store_country, '')] AS store_key,
           [coalesce(supplier_name, ''), coalesce(supplier_email, '')] AS supplier_key
    FROM distinct_messages
) ON COLUMNS(* EXCLUDE message_id) INTO NAME dimension VALUE member

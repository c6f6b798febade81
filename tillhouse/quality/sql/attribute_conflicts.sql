-- How many known values each member has for each attribute.
-- uses: conformed_feed
WITH cells AS (
    SELECT if(column_name = 'pet_category', 'product', split_part(column_name, '_', 1)) AS dimension, column_name,
           members[dimension] AS member, nullif(cell, '') AS known
    FROM (
        SELECT MAP {
                   'customer': [customer_first_name, customer_last_name, customer_email],
                   'seller': [seller_first_name, seller_last_name, seller_email],
                   'product': [product_name, product_brand],
                   'store': [store_name, store_city, store_country],
                   'supplier': [supplier_name, supplier_email]
               } AS members,
               coalesce(nullif(COLUMNS('^(customer_age|product_(price|weight|rating|reviews))$'), 0)::TEXT, ''),
               COLUMNS('^((customer|seller)_(country|postal_code)|customer_pet_.*|pet_category)$'),
               COLUMNS('^product_(category|color|size|material|description|.*_date)$'),
               COLUMNS('^(store_(location|state|phone|email)|supplier_(contact|phone|address|city|country))$')
        FROM conformed_feed
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE members)))
)
SELECT dimension, column_name, count(*) AS members, count(*) FILTER (n > 1) AS conflicting_members,
       count(*) FILTER (n = 0) AS unknown_members, max(n) AS max_values
FROM (SELECT dimension, column_name, member, count(DISTINCT known) AS n FROM cells GROUP BY ALL)
GROUP BY ALL

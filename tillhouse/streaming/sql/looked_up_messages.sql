-- Each message with the keys that the stored dimensions have for it.
-- uses: dated_messages, message_members, stored_members
WITH keyed AS (
    PIVOT (
        SELECT message_id, dimension, key
        FROM message_members
        LEFT JOIN (FROM stored_members WHERE list_count(member) = len(member)) USING (dimension, member)
    ) ON dimension IN ('customer_key', 'seller_key', 'product_key', 'store_key', 'supplier_key') USING max(key)
)
SELECT keyed.*, strftime(sale_day, '%Y%m%d')::INT AS date_key, sale_quantity AS quantity,
       sale_total_price::DOUBLE AS total_price,
       if(customer_key + seller_key + product_key + store_key + supplier_key + date_key IS NULL, 'parked', 'resolved')
           AS status
FROM keyed JOIN dated_messages USING (message_id)

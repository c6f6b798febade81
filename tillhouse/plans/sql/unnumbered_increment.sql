-- The fact rows for the arrivals without their sale keys. Unknown members are numbered after the stored ones.
-- uses: usable_messages, message_members, stored_members
WITH wanted AS (
    FROM message_members SEMI JOIN usable_messages USING (message_id)
), extended AS (
    SELECT dimension, member, rank() OVER (PARTITION BY dimension ORDER BY max(key), member) AS key
    FROM (FROM stored_members UNION ALL BY NAME FROM wanted)
    GROUP BY dimension, member
), keyed AS (
    PIVOT (SELECT message_id, dimension, key FROM wanted JOIN extended USING (dimension, member))
    ON dimension IN ('customer_key', 'seller_key', 'product_key', 'store_key', 'supplier_key') USING max(key)
)
SELECT keyed.*, strftime(sale_day, '%Y%m%d')::INT AS date_key, sale_quantity AS quantity,
       sale_total_price::DOUBLE AS total_price
FROM keyed JOIN usable_messages USING (message_id)

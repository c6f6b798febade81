-- Each message after the dimensions have gained the members of the waiting files.
-- uses: looked_up_messages, load_csv_by_position, load_csv_by_name
WITH loaded AS (
    UNPIVOT (
        SELECT [customer_email, customer_first_name, customer_last_name] AS customer_key,
               [seller_email, seller_first_name, seller_last_name] AS seller_key,
               [coalesce(product_name, ''), coalesce(product_brand, '')] AS product_key,
               [coalesce(store_name, ''), coalesce(store_city, ''), coalesce(store_country, '')] AS store_key,
               [coalesce(supplier_name, ''), coalesce(supplier_email, '')] AS supplier_key
        FROM (FROM load_csv_by_position UNION ALL FROM load_csv_by_name)
    ) ON COLUMNS(*) INTO NAME dimension VALUE member
), grown AS (
    SELECT dimension, member, rank() OVER (PARTITION BY dimension ORDER BY max(key), member) AS key
    FROM (FROM stored_members UNION ALL BY NAME FROM loaded WHERE list_count(member) = len(member))
    GROUP BY dimension, member
), keyed AS (
    PIVOT (
        SELECT message_id, dimension, key
        FROM message_members LEFT JOIN (FROM grown WHERE list_count(member) = len(member)) USING (dimension, member)
    ) ON dimension IN ('customer_key', 'seller_key', 'product_key', 'store_key', 'supplier_key') USING max(key)
), judged AS (
    SELECT keyed.*,
           CASE WHEN sale_day IS NULL THEN 'date'
                WHEN message_id IN (SELECT message_id FROM message_members WHERE list_count(member) < len(member))
                    THEN 'null_key'
                WHEN customer_key + seller_key + product_key + store_key + supplier_key IS NULL
                    THEN 'unknown_member' END AS reason
    FROM keyed JOIN dated_messages USING (message_id)
)
SELECT judged.* EXCLUDE (reason), date_key, quantity, total_price,
       if(status = 'parked' AND reason IS NULL, 'recovered', status) AS status, reason
FROM judged JOIN looked_up_messages USING (message_id)

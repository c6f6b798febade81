-- Each store's sales by how their total compares with price times quantity.
-- uses: dated_feed
SELECT store_name, store_city, store_country,
       CASE WHEN sale_quantity < 0 OR amount < 0 THEN 'return' WHEN listed IS NULL OR amount IS NULL THEN 'unknown'
            WHEN amount = 0 AND source = 'b' THEN 'free_or_missing'
            WHEN amount = listed THEN 'list_price' WHEN amount = 0 THEN 'free'
            WHEN amount < listed THEN 'discount' ELSE 'overcharge' END AS outcome,
       count(*) AS row_count, sum(listed)::DOUBLE AS list_value, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT *, CASE WHEN product_price > 0 AND sale_quantity != 0
                   THEN product_price::DECIMAL(28, 2) * sale_quantity END AS listed
    FROM dated_feed
)
GROUP BY ALL

-- Product pairs that share at least two visits, found by pairing every visit's products.
-- uses: described_sales
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY name, brand) AS visits
    FROM (
        SELECT DISTINCT buyer.customer_key, store.store_key, sale_day, product.name, product.brand FROM described_sales
    )
)
SELECT one.name AS name_1, one.brand AS brand_1, other.name AS name_2, other.brand AS brand_2,
       count(*) AS visits_together, one.visits AS visits_1, other.visits AS visits_2
FROM bought one JOIN bought other USING (customer_key, store_key, sale_day)
WHERE [one.name, one.brand] < [other.name, other.brand]
GROUP BY ALL
HAVING count(*) >= 2

-- One version per run of days with the same price.
-- uses: daily_prices
SELECT product_name, product_brand, (row_number() OVER in_time)::INT AS version, price, price_day AS valid_from,
       lead(price_day) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM daily_prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_name, product_brand ORDER BY price_day)
)
WINDOW in_time AS (PARTITION BY product_name, product_brand ORDER BY price_day)

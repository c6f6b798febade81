-- Sales without a total at the last price seen on or before their day.
-- uses: dated_feed, daily_prices
SELECT id, sale.product_name, sale.product_brand, sale_day, sale_quantity, price_day, price AS unit_price,
       price * sale_quantity AS estimated_total
FROM (FROM dated_feed WHERE source = 'a' AND sale_total_price IS NULL AND sale_day IS NOT NULL) sale
ASOF LEFT JOIN daily_prices seen
  ON sale.product_name = seen.product_name AND sale.product_brand = seen.product_brand AND sale_day >= price_day

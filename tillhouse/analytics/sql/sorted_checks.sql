-- All sale totals in order, per store country and year.
-- uses: dated_feed
SELECT store_country, year(sale_day) AS year, list(sale_total_price ORDER BY sale_total_price) AS totals
FROM dated_feed
WHERE sale_day IS NOT NULL AND sale_total_price IS NOT NULL
GROUP BY ALL

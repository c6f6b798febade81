-- The true numbers that the buyer sketches estimate.
-- uses: dated_feed
SELECT store_country, period, count(*) AS row_count,
       count(DISTINCT [customer_first_name, customer_last_name, customer_email]) AS buyers
FROM (SELECT *, unnest([left(sale_day::TEXT, 7), left(sale_day::TEXT, 4), 'all']) AS period FROM dated_feed)
WHERE sale_day IS NOT NULL AND COLUMNS('^customer_(first_name|last_name|email)$') IS NOT NULL
GROUP BY ALL

-- Each valid sale date text of either source or of the arrivals, with its day.
SELECT sale_date, TRY_CAST(regexp_replace(sale_date, '(.*)/(.*)/(.*)', '\3-\1-\2') AS DATE) AS sale_day
FROM (SELECT sale_date FROM staging_a UNION SELECT sale_date FROM staging_b UNION SELECT sale_date FROM sale_arrivals)
WHERE regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND sale_day >= DATE '0001-01-01'

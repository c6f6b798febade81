-- The sale dates that can't be read.
-- uses: dated_feed
SELECT source, sale_date,
       CASE WHEN coalesce(sale_date, '') = '' THEN 'missing'
            WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'calendar'
            ELSE 'format' END AS reason,
       count(*) AS row_count, sum(amount)::DOUBLE AS revenue
FROM dated_feed
WHERE sale_day IS NULL
GROUP BY ALL

-- The days seen, and a row of nulls for the invalid dates.
-- uses: dated_feed
SELECT (year(sale_day) * 10000 + month(sale_day) * 100 + day(sale_day))::INT AS date_key, sale_day AS full_date,
       year(sale_day)::INT AS year, month(sale_day)::INT AS month, day(sale_day)::INT AS day,
       quarter(sale_day)::INT AS quarter, isodow(sale_day)::INT AS day_of_week
FROM dated_feed
GROUP BY sale_day

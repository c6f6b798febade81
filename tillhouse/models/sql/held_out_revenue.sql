-- The actual revenue of each category on each of the last 28 days.
-- uses: dated_feed
WITH last AS (
    SELECT max(sale_day) AS day FROM dated_feed
), grid AS (
    SELECT product_category, (SELECT day FROM last) - unnest(range(28))::INT AS sale_day
    FROM (SELECT DISTINCT product_category FROM dated_feed WHERE sale_day <= (SELECT day - 28 FROM last))
)
SELECT product_category, sale_day, coalesce(sum(amount), 0)::DOUBLE AS actual_revenue
FROM grid LEFT JOIN dated_feed USING (product_category, sale_day)
GROUP BY ALL

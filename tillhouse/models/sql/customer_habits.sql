-- Orders, spend and recency of each customer with dated rows, and whether the arrivals name them.
-- uses: dated_feed
SELECT COLUMNS('^customer_(first_name|last_name|email)$') AS "\1", count(*) AS order_count,
       coalesce(sum(amount), 0)::DOUBLE AS spend,
       ((SELECT max(sale_day) FROM dated_feed) - max(sale_day))::INT AS recency_days,
       bool_or(returned IS TRUE) AS bought_again
FROM dated_feed
NATURAL LEFT JOIN (
    SELECT DISTINCT customer_first_name, customer_last_name, customer_email, true AS returned FROM sale_arrivals
)
WHERE sale_day IS NOT NULL AND COLUMNS('^customer_(first_name|last_name|email)$') IS NOT NULL
GROUP BY customer_first_name, customer_last_name, customer_email

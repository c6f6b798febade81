-- The ten customers whose messages add up to the most.
-- uses: distinct_messages
SELECT rank() OVER (ORDER BY total_purchases DESC, email, first_name, last_name) AS purchase_rank, *
FROM (
    SELECT COLUMNS('^customer_(first_name|last_name|email)$') AS "\1",
           sum(sale_total_price)::DOUBLE AS total_purchases, count(*) AS order_count
    FROM distinct_messages
    WHERE COLUMNS('^customer_(first_name|last_name|email)$') IS NOT NULL
    GROUP BY ALL
)
QUALIFY purchase_rank <= 10

-- One version per run of days on which a customer gave the same complete address.
-- uses: dated_feed
WITH daily AS (
    SELECT COLUMNS('^customer_(first_name|last_name|email)$') AS "\1", sale_day,
           max([customer_country, customer_postal_code]) AS address
    FROM dated_feed
    WHERE sale_day IS NOT NULL AND customer_country != '' AND customer_postal_code != ''
    GROUP BY ALL
)
SELECT first_name, last_name, email, (row_number() OVER in_time)::INT AS version, address[1] AS country,
       address[2] AS postal_code, sale_day AS valid_from, lead(sale_day) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    FROM daily
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY first_name, last_name, email ORDER BY sale_day)
)
WINDOW in_time AS (PARTITION BY first_name, last_name, email ORDER BY sale_day)

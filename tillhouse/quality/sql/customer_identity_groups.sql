-- Customer keys grouped by following every chain of links.
-- uses: conformed_feed
WITH RECURSIVE plain AS (
    SELECT DISTINCT [customer_email, customer_first_name, customer_last_name] AS key,
           lower(trim(COLUMNS('^customer_(first_name|last_name|email|postal_code)$'), ' ')) AS "\1"
    FROM conformed_feed
    WHERE COLUMNS('^customer_(first_name|last_name|email)$') IS NOT NULL
), marks AS (
    SELECT key, [email] AS mark FROM plain
    UNION SELECT key, [first_name, last_name, postal_code] FROM plain
), links AS (
    SELECT DISTINCT one.key AS here, other.key AS there
    FROM marks one JOIN marks other USING (mark)
    WHERE NOT list_contains(mark, '')
), reached(key, here) AS (
    SELECT key, key FROM plain
    UNION SELECT key, there FROM reached JOIN links USING (here)
)
SELECT key[2] AS first_name, key[3] AS last_name, key[1] AS email, min(here)[2] AS group_first_name,
       min(here)[3] AS group_last_name, min(here)[1] AS group_email, count(*) AS group_size
FROM reached
GROUP BY key

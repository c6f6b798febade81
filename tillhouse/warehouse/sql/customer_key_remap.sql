-- Customer keys before and after a rebuild that includes the arrivals.
-- uses: conformed_feed, dim_customer
WITH everyone AS (
    SELECT COLUMNS('^customer_(first_name|last_name|email)$') AS "\1",
           [coalesce(customer_pet_type, ''), coalesce(customer_pet_name, ''), coalesce(customer_pet_breed, '')] AS pet
    FROM (FROM conformed_feed UNION ALL BY NAME FROM sale_arrivals)
), rebuilt AS (
    SELECT first_name, last_name, email, rank() OVER (ORDER BY email, first_name, last_name) AS later
    FROM everyone
    GROUP BY first_name, last_name, email
    HAVING [max(pet[1]), max(pet[2]), max(pet[3])] IN (SELECT pet FROM everyone)
)
SELECT first_name, last_name, email, max(customer_key) AS old_key, max(later) AS new_key,
       CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'dropped'
            WHEN old_key = new_key THEN 'same' ELSE 'moved' END AS status
FROM (FROM dim_customer UNION ALL BY NAME FROM rebuilt)
GROUP BY first_name, last_name, email

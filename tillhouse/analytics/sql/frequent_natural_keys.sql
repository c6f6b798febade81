-- The members with at least 1% of the rows.
-- uses: feed_members
SELECT dimension, member[1] AS key_1, member[2] AS key_2, member[3] AS key_3, count(*) AS approx_rows
FROM feed_members
WHERE dimension NOT IN ('pet', 'category')
GROUP BY dimension, member
HAVING 100 * count(*) >= (SELECT count(*) FROM conformed_feed)

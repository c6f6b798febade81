-- Each record once, with its copies in each source.
-- uses: conformed_feed
SELECT * EXCLUDE (source), count(*) FILTER (source = 'a') AS copies_a, count(*) FILTER (source = 'b') AS copies_b
FROM conformed_feed
GROUP BY ALL

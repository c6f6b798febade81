-- Members that one source knows alone, and that both know.
-- uses: feed_members
SELECT dimension, count(*) FILTER (sources = 'aa') AS only_a, count(*) FILTER (sources = 'bb') AS only_b,
       count(*) FILTER (sources = 'ab') AS in_both
FROM (SELECT dimension, min(source) || max(source) AS sources FROM feed_members GROUP BY dimension, member)
GROUP BY dimension

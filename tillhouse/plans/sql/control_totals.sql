-- Rows and revenue of every table from staging to the marts.
-- uses: snowflake_keys, mart_totals
SELECT table_name, row_count,
       CASE WHEN table_name = 'fact_sales' THEN (SELECT sum(amount)::DOUBLE FROM described_sales) END AS revenue
FROM snowflake_keys
UNION ALL SELECT table_name, row_count, revenue FROM mart_totals
UNION ALL SELECT 'staging_a', count(*), sum(amount)::DOUBLE FROM dated_feed WHERE source = 'a'
UNION ALL SELECT 'staging_b', count(*), sum(amount)::DOUBLE FROM dated_feed WHERE source = 'b'

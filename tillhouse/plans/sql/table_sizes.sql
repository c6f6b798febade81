-- The row counts of a complete warehouse.
-- uses: snowflake_keys, mart_totals
SELECT table_name AS name, row_count AS total_rows
FROM (FROM snowflake_keys UNION ALL BY NAME FROM mart_totals)
ORDER BY name

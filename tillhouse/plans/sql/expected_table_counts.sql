-- The expected tables before the marts are built.
-- uses: table_sizes
SELECT name AS table_name, if(name ^@ 'report_', 0, total_rows) AS row_count
FROM table_sizes
WHERE name NOT IN ('dim_pet', 'dim_category')

-- The tables of a rebuild whose first run ended after the dimensions.
-- uses: table_sizes
SELECT name AS table_name, total_rows AS row_count, if(name ^@ 'dim_', 1, 2) AS finished_in_run
FROM table_sizes

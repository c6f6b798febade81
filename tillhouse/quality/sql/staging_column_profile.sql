-- Gaps, distinct values and ranges of every column.
-- uses: staged_rows
WITH cells AS (
    SELECT source, column_name, cell, CASE WHEN column_type = 'VARCHAR' THEN cell END AS text,
           CASE WHEN column_type != 'VARCHAR' THEN TRY_CAST(cell AS DOUBLE) END AS number
    FROM (SELECT COLUMNS(*)::TEXT FROM staged_rows)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source)))
    JOIN (DESCRIBE staging_a) USING (column_name)
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (text = '' OR number = 0) AS default_count, count(DISTINCT cell) AS distinct_count,
       max(length(text))::INT AS max_length, min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL

-- One row per sale record and column: its text, and whether the record is misshapen or the text misfits.
-- uses: csv_fields
WITH sale_columns AS (
    SELECT row_number() OVER () AS place, column_name, column_type FROM (DESCRIBE staging_a)
), headers AS (
    SELECT source, file_id, fields AS names FROM csv_fields WHERE record_no = 0
)
SELECT source, file_id, record_no, record_text, place, column_name,
       (len(fields) = if(source = 'a', 50, len(names))) IS NOT TRUE AS misshapen,
       if(source = 'a', fields[place], nullif(fields[list_position(names, column_name)], '')) AS cell,
       cell IS NOT NULL AND (CASE
           WHEN column_type = 'VARCHAR' THEN true
           WHEN column_type IN ('BIGINT', 'INTEGER') AND NOT regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN false
           WHEN column_type = 'BIGINT' THEN TRY_CAST(cell AS BIGINT) IS NOT NULL
           WHEN column_type = 'INTEGER' THEN TRY_CAST(cell AS INT) IS NOT NULL
           WHEN source = 'b' THEN isfinite(TRY_CAST(cell AS DOUBLE))
           WHEN column_type = 'DECIMAL(3,1)' THEN TRY_CAST(cell AS DECIMAL(3, 1)) IS NOT NULL
           ELSE TRY_CAST(cell AS DECIMAL(10, 2)) IS NOT NULL
       END) IS NOT TRUE AS misfit
FROM (
    SELECT *, unnest(range(1, 51)) AS place
    FROM csv_fields LEFT JOIN headers USING (source, file_id)
    WHERE record_no != 0
) JOIN sale_columns USING (place)

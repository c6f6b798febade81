-- Where each file's header departs from the sale columns.
-- uses: csv_fields
WITH headers AS (
    SELECT source, file_id,
           list_transform(
               fields, lambda name: coalesce(if(source = 'a', lower(replace(trim(name), ' ', '_')), name), '')
           ) AS names,
           (SELECT list(column_name) FROM (DESCRIBE staging_a)) AS expected
    FROM csv_fields
    WHERE record_no = 0 AND fields IS NOT NULL AND record_text != ''
)
SELECT source, file_id, column_name, list_position(expected, column_name) AS expected_position,
       list_position(names, column_name) AS found_position,
       CASE WHEN expected_position IS NULL THEN 'unknown' WHEN found_position IS NULL THEN 'missing'
            WHEN len(list_filter(names, lambda name: name = column_name)) > 1 THEN 'duplicate'
            WHEN source = 'a' AND found_position != expected_position THEN 'misplaced' END AS finding
FROM (SELECT *, unnest(list_distinct(names || expected)) AS column_name FROM headers)
WHERE finding IS NOT NULL
UNION ALL
SELECT source, file_id, NULL, NULL, NULL, if(bool_or(record_no = 0), 'unreadable', 'absent')
FROM csv_fields ANTI JOIN headers USING (source, file_id)
GROUP BY source, file_id

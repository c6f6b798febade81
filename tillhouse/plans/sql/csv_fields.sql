-- The values of each archived record; null if its quoting is broken.
SELECT *, CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\n]*),)+') THEN
    list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\n]*),', 1),
        lambda field: CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
    ) END AS fields
FROM (SELECT 'a' AS source, * FROM csv_a UNION ALL SELECT 'b', * FROM csv_b)

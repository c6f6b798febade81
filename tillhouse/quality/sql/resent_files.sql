-- Files compared by their whole lists of records.
-- uses: csv_fields
SELECT source, file_id, count(*) FILTER (record_no != 0) AS record_count,
       min(file_id) OVER (PARTITION BY source, list(record_text ORDER BY record_no)) AS first_file_id,
       first_file_id != file_id AS is_resent
FROM csv_fields
GROUP BY source, file_id

-- Whether each archived file is accepted, and its number of sale records.
-- uses: csv_fields, csv_cells
SELECT source, file_id, count(*) FILTER (record_no != 0) AS record_count,
       (source = 'a' OR bool_or(record_no = 0 AND fields IS NOT NULL)) AND NOT bool_or(bad IS TRUE) AS accepted
FROM csv_fields
LEFT JOIN (SELECT source, file_id, bool_or(misshapen OR misfit) AS bad FROM csv_cells GROUP BY ALL)
  USING (source, file_id)
GROUP BY source, file_id

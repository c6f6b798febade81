-- Every record that makes its file fail to load.
-- uses: csv_cells
SELECT source, file_id, record_no, if(misshapen, 'shape', 'number') AS reason,
       arg_min(column_name, place) FILTER (NOT misshapen) AS bad_column, record_text
FROM csv_cells
WHERE misshapen OR misfit
GROUP BY source, file_id, record_no, misshapen, record_text

-- The records of the accepted files, each as a map from column to text.
-- uses: csv_cells, csv_verdicts
SELECT source, file_id, map(list(column_name ORDER BY place), list(cell ORDER BY place)) AS cells
FROM csv_cells JOIN csv_verdicts USING (source, file_id)
WHERE accepted
GROUP BY source, file_id, record_no

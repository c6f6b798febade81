-- Status, stored rows and revenue of each of source A's files.
-- uses: csv_verdicts, accepted_records
SELECT file_id, if(accepted, 'loaded', 'rejected') AS status, count(cells) AS row_count,
       sum(cells['sale_total_price']::DECIMAL(10, 2))::DOUBLE AS revenue
FROM csv_verdicts LEFT JOIN accepted_records USING (source, file_id)
WHERE source = 'a'
GROUP BY ALL

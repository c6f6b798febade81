-- The report of a first load on top of the staging tables.
-- uses: staged_rows, csv_verdicts
SELECT source, (SELECT count(*) FROM staged_rows WHERE staged_rows.source = listed.source) AS rows_before,
       count(*) FILTER (accepted) AS files_loaded, count(*) FILTER (NOT accepted) AS files_rejected,
       coalesce(sum(record_count) FILTER (accepted), 0)::BIGINT AS rows_loaded,
       (SELECT count(*) FROM staged_rows WHERE staged_rows.source = listed.source) + rows_loaded AS row_count
FROM (VALUES ('a'), ('b')) listed(source) LEFT JOIN csv_verdicts USING (source)
GROUP BY source

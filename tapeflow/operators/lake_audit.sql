-- Rows of every log file in the lake against the rows recorded at its conversion.
WITH r AS (
  SELECT source_file, row_in_file FROM trade_ticks UNION ALL SELECT source_file, row_in_file FROM quote_dumps
  UNION ALL SELECT source_file, row_in_file FROM session_events),
l AS (SELECT regexp_replace(source_file, '\.parquet$', '.csv') AS file_name,
  count(DISTINCT row_in_file) AS lake_rows, count(*) - count(DISTINCT row_in_file) AS repeated_rows FROM r GROUP BY 1),
m AS (SELECT file_name, max(csv_rows) FILTER (status = 'converted') AS expected_rows FROM ingest_manifest GROUP BY 1)
SELECT file_name, expected_rows, coalesce(lake_rows, 0) AS lake_rows, coalesce(repeated_rows, 0) AS repeated_rows,
  CASE WHEN expected_rows IS NULL AND lake_rows > 0 THEN 'unverified' WHEN expected_rows IS NULL THEN 'pending'
    WHEN coalesce(lake_rows, 0) < expected_rows THEN 'lost_rows' WHEN lake_rows > expected_rows THEN 'surplus_rows'
    ELSE 'ok' END AS state
FROM m FULL JOIN l USING (file_name)

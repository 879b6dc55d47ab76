-- Rows kept and copies left out per kind and UTC day.
WITH r AS (
  SELECT 'ticks_simple' AS kind, source_file, row_in_file, utc_now FROM trade_ticks
  UNION ALL SELECT 'quotes', source_file, row_in_file, utc_now FROM quote_dumps
  UNION ALL SELECT 'events', source_file, row_in_file, utc_now FROM session_events)
SELECT kind, timezone('UTC', utc_now)::DATE AS day, count(DISTINCT (source_file, row_in_file)) AS rows,
  count(*) - count(DISTINCT (source_file, row_in_file)) AS repeats_removed, count(DISTINCT source_file) AS source_files
FROM r GROUP BY ALL

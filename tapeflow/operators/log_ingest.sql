-- Status of each capture log in the later listing: active, already_done, changed, count_mismatch or converted.
WITH a AS ({{log_catalog}}), b AS ({{earliest_catalog}}), r AS ({{row_reconciliation}}),
s AS (
  SELECT a.file_name, a.symbol_key, a.session, a.kind,
    CASE
      WHEN epoch_us((SELECT max(listed_at) FROM log_files)) - epoch_us(a.modification_time) < 5400000000::BIGINT THEN 'active'
      WHEN a.file_name IN (SELECT file_name FROM ingest_manifest WHERE status = 'converted') THEN 'already_done'
      WHEN b.file_name IS NULL OR b.length <> a.length OR b.modification_time <> a.modification_time THEN 'changed'
      WHEN coalesce(r.csv_rows, 0) <> coalesce(r.lake_rows, 0) THEN 'count_mismatch'
      ELSE 'converted' END AS status,
    coalesce(r.csv_rows, 0) AS c, coalesce(r.lake_rows, 0) AS l
  FROM a LEFT JOIN b ON a.file_name = b.file_name LEFT JOIN r ON a.file_name = r.file_name
)
SELECT file_name, symbol_key, session, kind, status,
  CASE WHEN status IN ('count_mismatch', 'converted') THEN c END AS csv_rows,
  CASE WHEN status IN ('count_mismatch', 'converted') THEN l END AS lake_rows
FROM s

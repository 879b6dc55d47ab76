-- Lake session events as capture-format lines.
WITH t AS (SELECT DISTINCT ON (source_file, row_in_file) * FROM session_events)
SELECT regexp_replace(source_file, '\.parquet$', '.csv') AS file_name, 1::BIGINT AS line_no,
  'utc_now,event,details' AS line
FROM t GROUP BY source_file
UNION ALL
SELECT regexp_replace(source_file, '\.parquet$', '.csv'), row_in_file + 2,
  concat_ws(',', coalesce(strftime(timezone('UTC', utc_now), '%Y-%m-%dT%H:%M:%S.%f') || '0Z', ''), coalesce(event, ''), CASE WHEN details IS NULL THEN '' WHEN regexp_matches(translate(details, chr(13) || chr(10), '  '), '[,"]') THEN '"' || replace(translate(details, chr(13) || chr(10), '  '), '"', '""') || '"' ELSE translate(details, chr(13) || chr(10), '  ') END)
FROM t

-- Lake quotes as capture-format lines.
WITH t AS (SELECT DISTINCT ON (source_file, row_in_file) * FROM quote_dumps)
SELECT regexp_replace(source_file, '\.parquet$', '.csv') AS file_name, 1::BIGINT AS line_no,
  'utc_now,symbol,quote_dump' AS line
FROM t GROUP BY source_file
UNION ALL
SELECT regexp_replace(source_file, '\.parquet$', '.csv'), row_in_file + 2,
  concat_ws(',', coalesce(strftime(timezone('UTC', utc_now), '%Y-%m-%dT%H:%M:%S.%f') || '0Z', ''), CASE WHEN symbol IS NULL THEN '' WHEN regexp_matches(translate(symbol, chr(13) || chr(10), '  '), '[,"]') THEN '"' || replace(translate(symbol, chr(13) || chr(10), '  '), '"', '""') || '"' ELSE translate(symbol, chr(13) || chr(10), '  ') END, CASE WHEN quote_dump IS NULL THEN '' WHEN regexp_matches(translate(quote_dump, chr(13) || chr(10), '  '), '[,"]') THEN '"' || replace(translate(quote_dump, chr(13) || chr(10), '  '), '"', '""') || '"' ELSE translate(quote_dump, chr(13) || chr(10), '  ') END)
FROM t

-- Lake ticks as capture-format lines: a header, then one line per distinct row in row order.
WITH t AS (SELECT DISTINCT ON (source_file, row_in_file) * FROM trade_ticks)
SELECT regexp_replace(source_file, '\.parquet$', '.csv') AS file_name, 1::BIGINT AS line_no,
  'utc_now,symbol,price,size,side' AS line
FROM t GROUP BY source_file
UNION ALL
SELECT regexp_replace(source_file, '\.parquet$', '.csv'), row_in_file + 2,
  concat_ws(',', coalesce(strftime(timezone('UTC', utc_now), '%Y-%m-%dT%H:%M:%S.%f') || '0Z', ''), CASE WHEN symbol IS NULL THEN '' WHEN regexp_matches(translate(symbol, chr(13) || chr(10), '  '), '[,"]') THEN '"' || replace(translate(symbol, chr(13) || chr(10), '  '), '"', '""') || '"' ELSE translate(symbol, chr(13) || chr(10), '  ') END, CASE WHEN price IS NULL OR NOT isfinite(price) THEN 'NA' ELSE replace(replace(printf('%.17g', price), 'e+', 'E+'), 'e-', 'E-') END, CASE WHEN size IS NULL OR NOT isfinite(size) THEN 'NA' ELSE replace(replace(printf('%.17g', size), 'e+', 'E+'), 'e-', 'E-') END, coalesce(side, ''))
FROM t

-- Per raw file: lines, bytes with LFs, data lines that are not empty, and the latest listed length.
SELECT s.*, f.length, f.length = s.line_bytes - 1 AS torn
FROM (
  SELECT file_name, count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS line_bytes,
    count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '')::BIGINT AS lake_rows
  FROM raw_log_lines GROUP BY file_name
) AS s LEFT JOIN ({{latest_listing}}) AS f ON s.file_name = f.file_name

-- LF-terminated data lines against non-empty data lines, per raw file.
SELECT file_name, greatest(lines - CASE WHEN coalesce(torn, false) THEN 1 ELSE 0 END - 1, 0)::BIGINT AS csv_rows,
  lake_rows, greatest(lines - CASE WHEN coalesce(torn, false) THEN 1 ELSE 0 END - 1, 0) = lake_rows AS ok
FROM ({{file_line_stats}}) AS s

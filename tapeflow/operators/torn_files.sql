-- Raw files whose last line has no final LF.
SELECT file_name, length, line_bytes, length - line_bytes AS gap, torn FROM ({{file_line_stats}}) AS s

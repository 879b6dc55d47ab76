-- Capture logs in both listings whose length or modification time moved.
SELECT b.file_name, b.length AS length_before, a.length AS length_after,
  b.modification_time AS mtime_before, a.modification_time AS mtime_after
FROM ({{earliest_catalog}}) AS b JOIN ({{log_catalog}}) AS a ON a.file_name = b.file_name
WHERE a.length <> b.length OR a.modification_time <> b.modification_time

-- Eligible capture logs with no 'converted' manifest record.
SELECT c.file_name, c.symbol_key, c.kind
FROM ({{log_catalog}}) AS c JOIN ({{idle_files}}) AS i ON c.file_name = i.file_name
WHERE i.eligible AND c.file_name NOT IN (SELECT file_name FROM ingest_manifest WHERE status = 'converted')

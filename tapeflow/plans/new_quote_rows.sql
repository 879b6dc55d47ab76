-- Quote rows an ingest run publishes.
SELECT p.*, regexp_replace(p.file_name, '\.csv$', '.parquet') AS source_file, p.line_no - 2 AS row_in_file
FROM ({{raw_quotes_parse}}) AS p JOIN ({{log_ingest}}) AS s ON p.file_name = s.file_name
WHERE s.status = 'converted'

-- Rows of the latest folder listing.
SELECT * FROM log_files WHERE listed_at = (SELECT max(listed_at) FROM log_files)

-- Rows of the earliest folder listing.
SELECT * FROM log_files WHERE listed_at = (SELECT min(listed_at) FROM log_files)

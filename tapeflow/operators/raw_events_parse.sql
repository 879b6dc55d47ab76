-- Typed rows from events log lines: quoted fields unquoted, empty text as null, capture times to microseconds.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM raw_log_lines WHERE suffix(file_name, '__events.csv') AND line_no > 1
),
t AS (
  SELECT file_name, line_no,
    list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"?|[^,]*)', 1),
      lambda x: CASE WHEN starts_with(x, '"')
                THEN replace(CASE WHEN strlen(x) > 1 AND suffix(x, '"') THEN x[2:-2] ELSE x[2:] END, '""', '"')
                ELSE x END) AS raw
  FROM l WHERE text <> ''
),
u AS (
  SELECT file_name, line_no, list_transform(raw, lambda x: nullif(x, '')) AS f,
    CASE WHEN regexp_full_match(raw[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?Z')
      THEN TRY_CAST(substr(raw[1], 1, 19) || '.' || rpad(coalesce(regexp_extract(raw[1], '\.([0-9]+)Z', 1), ''), 6, '0') AS TIMESTAMP)
    END AS utc_now
  FROM t
)
SELECT file_name, line_no, utc_now, f[2] AS event, f[3] AS details FROM u

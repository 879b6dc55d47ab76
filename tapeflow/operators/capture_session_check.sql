-- Rows, times and longest silence of every capture session, and whether missing quotes were switched off.
WITH r AS (
  SELECT DISTINCT source_file, row_in_file, utc_now, 'ticks' AS kind FROM trade_ticks
  UNION ALL SELECT DISTINCT source_file, row_in_file, utc_now, 'quotes' FROM quote_dumps
  UNION ALL SELECT DISTINCT source_file, row_in_file, NULL, 'events' FROM session_events),
k AS (SELECT string_split(regexp_replace(source_file, '^.*?__(.+)__(\d{8}_\d{6})__[a-z_]+\.parquet$', '\1|\2'), '|') AS p,
  kind, utc_now FROM r),
s AS (SELECT p, kind, utc_now,
  epoch_us(utc_now) - lag(epoch_us(utc_now)) OVER (PARTITION BY p, utc_now IS NULL ORDER BY utc_now) AS step FROM k),
g AS (SELECT p, count(*) FILTER (kind = 'ticks') AS ticks, count(*) FILTER (kind = 'quotes') AS quotes,
  min(utc_now) AS first_utc, max(utc_now) AS last_utc, max(step) / 1e6 AS longest_silence FROM s GROUP BY p),
e AS (SELECT string_split(regexp_replace(source_file, '^.*?__(.+)__(\d{8}_\d{6})__events\.parquet$', '\1|\2'), '|') AS p,
  lower(regexp_extract(details, '(?:^|, )LogQuotes=([^,]*)', 1)) AS v FROM session_events WHERE utc_now IS NOT NULL),
o AS (SELECT p, CASE WHEN bool_or(v = 'true') THEN true WHEN bool_or(v = 'false') THEN false END AS quotes_on FROM e GROUP BY p)
SELECT g.p[1] AS symbol_key, g.p[2] AS session, ticks, quotes, first_utc, last_utc, longest_silence, quotes_on,
  CASE WHEN ticks = 0 THEN 'no_trades' WHEN quotes > 0 THEN 'complete' WHEN NOT quotes_on THEN 'quotes_off'
    ELSE 'quotes_missing' END AS verdict
FROM g LEFT JOIN o ON g.p = o.p

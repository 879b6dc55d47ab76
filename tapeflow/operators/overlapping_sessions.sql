-- Trades that equal another session's one by one, in runs of at least 20 at most 5 seconds apart.
WITH files AS (SELECT DISTINCT source_file, regexp_extract(source_file, '^.*?__(.+)__(\d{8}_\d{6})__ticks_simple\.parquet$', 1) AS symbol_key FROM trade_ticks),
t AS (
  SELECT source_file, symbol_key, utc_now, price, size, side, row_number() OVER (PARTITION BY source_file ORDER BY row_in_file) AS n
  FROM (SELECT DISTINCT ON (source_file, row_in_file) * FROM trade_ticks) JOIN files USING (source_file)
  WHERE utc_now IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL),
pairs AS (
  SELECT a.source_file, b.source_file AS partner, a.n, b.n - a.n AS shift, a.utc_now
  FROM t a JOIN t b ON a.symbol_key = b.symbol_key AND a.source_file <> b.source_file AND a.price = b.price AND a.size = b.size
    AND a.side IS NOT DISTINCT FROM b.side AND b.utc_now BETWEEN a.utc_now - INTERVAL 5 SECOND AND a.utc_now + INTERVAL 5 SECOND),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY source_file, partner, shift ORDER BY n) AS run FROM pairs),
shared AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY source_file, partner, shift, run) >= 20)
SELECT source_file, symbol_key, coalesce(trades, 0) AS trades, coalesce(shared_trades, 0) AS shared_trades,
  coalesce(shared_minutes, 0) AS shared_minutes, coalesce(partners, 0) AS partners
FROM files
LEFT JOIN (SELECT source_file, count(*) AS trades FROM t GROUP BY 1) USING (source_file)
LEFT JOIN (
  SELECT source_file, count(DISTINCT n) AS shared_trades, count(DISTINCT date_trunc('minute', utc_now)) AS shared_minutes, count(DISTINCT partner) AS partners
  FROM shared GROUP BY 1) USING (source_file)

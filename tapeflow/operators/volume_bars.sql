WITH t AS (
  SELECT *, sum(size) OVER (PARTITION BY symbol ORDER BY utc_now, source_file, row_in_file ROWS UNBOUNDED PRECEDING) AS stop
  FROM trade_ticks WHERE symbol IS NOT NULL AND utc_now IS NOT NULL AND size > 0 AND isfinite(size)),
p AS (SELECT *, unnest(range(floor((stop - size) / 1000)::BIGINT, ceil(stop / 1000)::BIGINT)) AS bar_no FROM t),
c AS (SELECT *, least(stop, (bar_no + 1) * 1000) - greatest(stop - size, bar_no * 1000) AS n, row(utc_now, source_file, row_in_file) AS place FROM p)
SELECT symbol, bar_no, min(utc_now) AS first_utc, max(utc_now) AS last_utc, arg_min_null(price, place) AS open_price, max(price) AS high_price,
  min(price) AS low_price, arg_max_null(price, place) AS close_price, sum(n) AS contracts_total, coalesce(sum(n) FILTER (side = 'BUY'), 0) AS contracts_buy,
  coalesce(sum(n) FILTER (side = 'SELL'), 0) AS contracts_sell,
  coalesce(sum(n) FILTER (side = 'BUY'), 0) - coalesce(sum(n) FILTER (side = 'SELL'), 0) AS delta_contracts, count(*) AS trades_count
FROM c GROUP BY symbol, bar_no

-- Each trade with its symbol's latest two-sided quote at or before it.
WITH q AS (
  SELECT DISTINCT ON (symbol, utc_now) symbol, utc_now AS quoted, bid, ask, bid_size, ask_size
  FROM ({{quote_fields}}) WHERE symbol IS NOT NULL AND utc_now IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
  ORDER BY symbol, utc_now, source_file DESC, row_in_file DESC),
t AS (SELECT * FROM trade_ticks WHERE symbol IS NOT NULL AND utc_now IS NOT NULL)
SELECT t.source_file, t.row_in_file, t.utc_now, t.symbol, t.price, t.size, t.side, q.bid, q.ask, q.bid_size, q.ask_size,
  (epoch_us(t.utc_now) - epoch_us(q.quoted)) / 1e6 AS quote_age,
  2 * abs(t.price - (q.bid + q.ask) / 2) AS effective_spread
FROM t ASOF LEFT JOIN q ON t.symbol = q.symbol AND t.utc_now >= q.quoted

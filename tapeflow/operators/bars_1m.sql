-- One-minute bars in join form: first/last rows by row_number, extremes and POC joined back.
WITH t AS ({{ticks_minutes}}),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, minute ORDER BY utc_now, source_file, row_in_file) AS rn_first,
    row_number() OVER (PARTITION BY symbol, minute ORDER BY utc_now DESC, source_file DESC, row_in_file DESC) AS rn_last
  FROM t
),
base AS (
  SELECT symbol, minute,
    first(price) FILTER (WHERE rn_first = 1) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    first(price) FILTER (WHERE rn_last = 1) AS close_price,
    coalesce(sum(size), 0)::DOUBLE AS contracts_total,
    coalesce(sum(size) FILTER (WHERE side = 'BUY'), 0)::DOUBLE AS contracts_buy,
    coalesce(sum(size) FILTER (WHERE side = 'SELL'), 0)::DOUBLE AS contracts_sell,
    count(*)::BIGINT AS trades_count
  FROM ordered GROUP BY symbol, minute
),
ext AS (
  SELECT t.symbol, t.minute,
    coalesce(sum(t.size) FILTER (WHERE t.side = 'BUY' AND t.price = b.high_price), 0)::DOUBLE AS bh,
    coalesce(sum(t.size) FILTER (WHERE t.side = 'SELL' AND t.price = b.high_price), 0)::DOUBLE AS sh,
    coalesce(sum(t.size) FILTER (WHERE t.side = 'BUY' AND t.price = b.low_price), 0)::DOUBLE AS bl,
    coalesce(sum(t.size) FILTER (WHERE t.side = 'SELL' AND t.price = b.low_price), 0)::DOUBLE AS sl
  FROM t JOIN base b ON t.symbol = b.symbol AND t.minute = b.minute
  GROUP BY t.symbol, t.minute
),
levels AS (
  SELECT symbol, minute, price, coalesce(sum(size), 0)::DOUBLE AS vol FROM t GROUP BY symbol, minute, price
),
poc AS (
  SELECT symbol, minute,
    first(price ORDER BY vol DESC, price IS NULL, price) AS poc_price,
    max(vol) AS poc_contracts,
    count(*)::BIGINT AS tpo_levels
  FROM levels GROUP BY symbol, minute
)
SELECT b.symbol, b.minute, open_price, high_price, low_price, close_price,
  contracts_total, contracts_buy, contracts_sell, trades_count,
  contracts_buy - contracts_sell AS delta_contracts,
  CASE WHEN high_price IS NOT NULL THEN bh END AS contracts_buy_at_high,
  CASE WHEN high_price IS NOT NULL THEN sh END AS contracts_sell_at_high,
  CASE WHEN high_price IS NOT NULL THEN bl END AS contracts_buy_at_low,
  CASE WHEN high_price IS NOT NULL THEN sl END AS contracts_sell_at_low,
  sum(contracts_buy - contracts_sell) OVER (PARTITION BY b.symbol ORDER BY b.minute
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cvd_contracts,
  poc_price, poc_contracts, tpo_levels
FROM base b
JOIN ext e ON b.symbol = e.symbol AND b.minute = e.minute
JOIN poc p ON b.symbol = p.symbol AND b.minute = p.minute

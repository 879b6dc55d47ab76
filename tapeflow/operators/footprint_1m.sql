-- Volume by price per symbol and minute; a null price is one level.
WITH t AS ({{ticks_minutes}})
SELECT symbol, minute, price,
  coalesce(sum(size), 0)::DOUBLE AS contracts,
  coalesce(sum(size) FILTER (WHERE side = 'BUY'), 0)::DOUBLE AS contracts_buy,
  coalesce(sum(size) FILTER (WHERE side = 'SELL'), 0)::DOUBLE AS contracts_sell,
  (coalesce(sum(size) FILTER (WHERE side = 'BUY'), 0) - coalesce(sum(size) FILTER (WHERE side = 'SELL'), 0))::DOUBLE AS delta,
  count(*)::BIGINT AS trades
FROM t GROUP BY symbol, minute, price

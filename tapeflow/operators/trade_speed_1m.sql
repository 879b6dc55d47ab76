-- One-minute trade speed with the default large-trade size of 5.
WITH t AS ({{ticks_minutes}})
SELECT symbol, minute, count(*)::BIGINT AS trades_per_min, avg(size) AS avg_contract_size,
  coalesce(sum(size), 0)::DOUBLE AS contracts_total, count(*) FILTER (WHERE size >= 5.0)::BIGINT AS large_trades_count
FROM t GROUP BY symbol, minute

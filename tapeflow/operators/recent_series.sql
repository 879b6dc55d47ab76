-- The latest 500 minute-table rows by (minute, symbol), indexed from 0 for the oldest, nulls as 0 in five series.
WITH mt AS ({{minute_table}}),
tail AS (SELECT *, row_number() OVER (ORDER BY minute DESC, symbol DESC) AS back FROM mt QUALIFY back <= 500)
SELECT (count(*) OVER () - back)::INTEGER AS idx, minute, symbol, cvd_contracts, delta_contracts, contracts_total,
  coalesce(imbalance_avg, 0) AS imbalance_avg, coalesce(spread_avg, 0) AS spread_avg,
  coalesce(trades_per_min, 0)::BIGINT AS trades_per_min, coalesce(contracts_buy, 0) AS contracts_buy,
  coalesce(contracts_sell, 0) AS contracts_sell
FROM tail

-- Summary statistics of the ten minute-table measures (pooled): moments and nearest-rank deciles.
WITH mt AS ({{minute_table}}),
long AS (SELECT * FROM (SELECT contracts_total::DOUBLE AS contracts_total, contracts_buy::DOUBLE AS contracts_buy, contracts_sell::DOUBLE AS contracts_sell, delta_contracts::DOUBLE AS delta_contracts, cvd_contracts::DOUBLE AS cvd_contracts, spread_avg::DOUBLE AS spread_avg, imbalance_avg::DOUBLE AS imbalance_avg, trades_per_min::DOUBLE AS trades_per_min, avg_contract_size::DOUBLE AS avg_contract_size, large_trades_count::DOUBLE AS large_trades_count FROM mt) UNPIVOT INCLUDE NULLS (value FOR metric IN (contracts_total, contracts_buy, contracts_sell, delta_contracts, cvd_contracts, spread_avg, imbalance_avg, trades_per_min, avg_contract_size, large_trades_count))),
g AS (
  SELECT metric, count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, max(value) AS max,
    list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS v
  FROM long GROUP BY metric
)
SELECT metric, n, mean, std, min, max,
  CASE WHEN n > 0 THEN v[floor((n - 1) * 0.1::DOUBLE + 0.5)::BIGINT + 1] END AS p10,
  CASE WHEN n > 0 THEN v[floor((n - 1) * 0.5::DOUBLE + 0.5)::BIGINT + 1] END AS p50,
  CASE WHEN n > 0 THEN v[floor((n - 1) * 0.9::DOUBLE + 0.5)::BIGINT + 1] END AS p90
FROM g

-- Per symbol and UTC day: bars, first and last minute, trades, volume, delta and the day's closing CVD.
WITH b AS ({{bars_1m}})
SELECT symbol, CAST(minute AS DATE) AS day, count(*)::BIGINT AS bar_minutes, min(minute) AS first_minute,
  max(minute) AS last_minute, sum(trades_count)::BIGINT AS trades, sum(contracts_total) AS contracts,
  sum(delta_contracts) AS day_delta, arg_max(cvd_contracts, minute) AS closing_cvd
FROM b GROUP BY symbol, CAST(minute AS DATE)

-- Each symbol's five busiest minutes; ties to the earlier minute.
WITH mt AS ({{minute_table}})
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY contracts_total DESC, minute)::INTEGER AS rank, minute,
  contracts_total, contracts_buy, contracts_sell, delta_contracts, trades_count, spread_avg
FROM mt QUALIFY rank <= 5

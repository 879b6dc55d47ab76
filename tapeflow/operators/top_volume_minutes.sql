-- The five busiest minutes across symbols; ties to the smaller (symbol, minute).
WITH mt AS ({{minute_table}})
SELECT row_number() OVER (ORDER BY contracts_total DESC, symbol, minute)::INTEGER AS rank, symbol, minute,
  contracts_total, contracts_buy, contracts_sell, delta_contracts, trades_count, spread_avg
FROM mt QUALIFY rank <= 5

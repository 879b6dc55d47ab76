-- The five highest and five lowest delta minutes across symbols, no sign filter.
WITH mt AS ({{minute_table}})
SELECT 'highest' AS direction, row_number() OVER (ORDER BY delta_contracts DESC, symbol, minute)::INTEGER AS rank,
  symbol, minute, delta_contracts, contracts_total, cvd_contracts
FROM mt QUALIFY rank <= 5
UNION ALL
SELECT 'lowest', row_number() OVER (ORDER BY delta_contracts ASC, symbol, minute)::INTEGER AS rank,
  symbol, minute, delta_contracts, contracts_total, cvd_contracts
FROM mt QUALIFY rank <= 5

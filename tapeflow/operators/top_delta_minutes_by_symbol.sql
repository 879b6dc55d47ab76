-- Per symbol, the five highest and five lowest delta minutes; ties to the earlier minute.
WITH mt AS ({{minute_table}})
SELECT symbol, 'highest' AS direction,
  row_number() OVER (PARTITION BY symbol ORDER BY delta_contracts DESC, minute)::INTEGER AS rank,
  minute, delta_contracts, contracts_total, cvd_contracts
FROM mt QUALIFY rank <= 5
UNION ALL
SELECT symbol, 'lowest', row_number() OVER (PARTITION BY symbol ORDER BY delta_contracts ASC, minute)::INTEGER AS rank,
  minute, delta_contracts, contracts_total, cvd_contracts
FROM mt QUALIFY rank <= 5

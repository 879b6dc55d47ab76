-- Ten bars with the largest aggressive volume at the high or low, per measure (pooled); nulls last.
WITH b AS ({{bars_1m}}),
long AS (
  SELECT *, 'contracts_buy_at_high' AS measure, contracts_buy_at_high AS value FROM b
  UNION ALL SELECT *, 'contracts_sell_at_high', contracts_sell_at_high FROM b
  UNION ALL SELECT *, 'contracts_buy_at_low', contracts_buy_at_low FROM b
  UNION ALL SELECT *, 'contracts_sell_at_low', contracts_sell_at_low FROM b
),
r AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, symbol, minute)::INTEGER AS rank FROM long QUALIFY rank <= 10)
SELECT measure, rank, symbol, minute, high_price, low_price, contracts_buy_at_high, contracts_sell_at_high,
  contracts_buy_at_low, contracts_sell_at_low
FROM r

-- The 30-column minute table: bars, then quote pressure, then trade speed, left-joined on (symbol, minute).
WITH b AS ({{bars_1m}}), p AS ({{quote_pressure_1m}}), s AS ({{trade_speed_1m}})
SELECT b.*, p.spread_avg, p.imbalance_avg, p.imbalance_max, p.imbalance_min, p.bid_size_avg, p.ask_size_avg,
  p.quotes_count, s.trades_per_min, s.avg_contract_size, s.contracts_total AS contracts_total_right,
  s.large_trades_count
FROM b
LEFT JOIN p ON b.symbol = p.symbol AND b.minute = p.minute
LEFT JOIN s ON b.symbol = s.symbol AND b.minute = s.minute

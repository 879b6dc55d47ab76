-- One-minute quote pressure: per-quote means, imbalance extremes and all-quote count.
WITH q AS ({{quote_book}}),
r AS (
  SELECT symbol, make_timestamp((epoch_us(utc_now) // 60000000) * 60000000) AS minute,
    ask - bid AS spread, (bid_size - ask_size) / nullif(bid_size + ask_size, 0) AS imbalance, bid_size, ask_size
  FROM q WHERE symbol IS NOT NULL AND utc_now IS NOT NULL
)
SELECT symbol, minute, avg(spread) AS spread_avg, avg(imbalance) AS imbalance_avg,
  max(imbalance) AS imbalance_max, min(imbalance) AS imbalance_min,
  avg(bid_size) AS bid_size_avg, avg(ask_size) AS ask_size_avg, count(*)::BIGINT AS quotes_count
FROM r GROUP BY symbol, minute

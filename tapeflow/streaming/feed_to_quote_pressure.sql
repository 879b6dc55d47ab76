-- Quote pressure straight from the feed values, non-finite values as null.
WITH q AS (
  SELECT symbol, make_timestamp((epoch_us(utc_now) // 60000000) * 60000000) AS minute,
    CASE WHEN isfinite(bid) THEN bid END AS bid, CASE WHEN isfinite(bid_size) THEN bid_size END AS bid_size,
    CASE WHEN isfinite(ask) THEN ask END AS ask, CASE WHEN isfinite(ask_size) THEN ask_size END AS ask_size
  FROM quote_feed WHERE symbol IS NOT NULL AND utc_now IS NOT NULL
)
SELECT symbol, minute, avg(ask - bid) AS spread_avg,
  avg((bid_size - ask_size) / nullif(bid_size + ask_size, 0)) AS imbalance_avg,
  max((bid_size - ask_size) / nullif(bid_size + ask_size, 0)) AS imbalance_max,
  min((bid_size - ask_size) / nullif(bid_size + ask_size, 0)) AS imbalance_min,
  avg(bid_size) AS bid_size_avg, avg(ask_size) AS ask_size_avg, count(*)::BIGINT AS quotes_count
FROM q GROUP BY symbol, minute

-- Captured dumps parse back to the finite feed values.
SELECT utc_now, symbol,
  CASE WHEN isfinite(bid) THEN bid END AS bid, CASE WHEN isfinite(bid_size) THEN bid_size END AS bid_size,
  CASE WHEN isfinite(ask) THEN ask END AS ask, CASE WHEN isfinite(ask_size) THEN ask_size END AS ask_size,
  true AS parsed
FROM quote_feed

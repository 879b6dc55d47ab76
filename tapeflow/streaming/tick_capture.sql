-- Captured ticks with the default minimum size of 0: side mapping and non-finite values as null.
SELECT utc_now, symbol,
  CASE WHEN isfinite(price) THEN price END AS price, CASE WHEN isfinite(size) THEN size END AS size,
  CASE WHEN aggressor = 'Buy' THEN 'BUY' WHEN aggressor = 'Sell' THEN 'SELL' ELSE 'UNKNOWN' END AS side
FROM trade_feed

-- File-name key of each symbol of the feed and the lake.
SELECT symbol,
  CASE WHEN symbol IS NULL OR regexp_full_match(symbol, '\s*') THEN 'UNKNOWN_SYMBOL'
       ELSE regexp_replace(symbol, '[/\\:*?"<>|\x00-\x1f]', '_', 'g') END AS symbol_key
FROM (SELECT symbol FROM trade_feed UNION SELECT symbol FROM trade_ticks) AS s

WITH q AS (
  SELECT symbol, utc_now, ask - bid AS spread, CASE WHEN bid_size + ask_size <> 0 THEN (bid_size - ask_size) / (bid_size + ask_size) END AS imbalance, bid_size, ask_size
  FROM ({{quote_book}}) WHERE symbol IS NOT NULL AND utc_now IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, utc_now ORDER BY source_file DESC, row_in_file DESC) = 1),
s AS (
  SELECT *, epoch_us(utc_now) AS a,
    least(epoch_us(utc_now) + 300000000, coalesce(lead(epoch_us(utc_now)) OVER (PARTITION BY symbol ORDER BY utc_now), epoch_us(utc_now) + 300000000)) AS b
  FROM q),
m AS (SELECT *, unnest(range(a // 60000000, (b - 1) // 60000000 + 1)) AS k FROM s),
w AS (SELECT *, least(b, (k + 1) * 60000000) - greatest(a, k * 60000000) AS us FROM m)
SELECT symbol, make_timestamp(k * 60000000) AS minute, sum(us)::DOUBLE / 1e6 AS seconds_quoted,
  sum(spread * us) / sum(us) FILTER (spread IS NOT NULL) AS spread_tw,
  sum(imbalance * us) / sum(us) FILTER (imbalance IS NOT NULL) AS imbalance_tw,
  sum(bid_size * us) / sum(us) FILTER (bid_size IS NOT NULL) AS bid_size_tw,
  sum(ask_size * us) / sum(us) FILTER (ask_size IS NOT NULL) AS ask_size_tw
FROM w GROUP BY symbol, k

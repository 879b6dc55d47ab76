-- Per-quote fields with spread and book imbalance (null for an empty book).
WITH q AS ({{quote_book}})
SELECT source_file, row_in_file, utc_now, symbol, bid, bid_size, ask, ask_size,
  ask - bid AS spread,
  (bid_size - ask_size) / nullif(bid_size + ask_size, 0) AS book_imbalance,
  parsed
FROM q

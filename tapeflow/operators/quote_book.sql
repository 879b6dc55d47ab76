-- Book fields of each logged quote: the first adjacent Bid, BidSize, Ask, AskSize run, finite numbers only.
WITH m AS (
  SELECT *,
    coalesce(regexp_matches(quote_dump, 'Bid=([^,]+), *BidSize=([^,]+), *Ask=([^,]+), *AskSize=([^, }]+)'), false) AS parsed,
    regexp_extract(quote_dump, 'Bid=([^,]+), *BidSize=([^,]+), *Ask=([^,]+), *AskSize=([^, }]+)',
                   ['bid', 'bid_size', 'ask', 'ask_size']) AS g
  FROM quote_dumps
),
n AS (
  SELECT *,
    CASE WHEN parsed AND regexp_full_match(g.bid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.bid AS DOUBLE) END AS bid0,
    CASE WHEN parsed AND regexp_full_match(g.bid_size, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.bid_size AS DOUBLE) END AS bid_size0,
    CASE WHEN parsed AND regexp_full_match(g.ask, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.ask AS DOUBLE) END AS ask0,
    CASE WHEN parsed AND regexp_full_match(g.ask_size, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g.ask_size AS DOUBLE) END AS ask_size0
  FROM m
)
SELECT source_file, row_in_file, utc_now, symbol, quote_dump, parsed,
  CASE WHEN isfinite(bid0) THEN bid0 END AS bid,
  CASE WHEN isfinite(bid_size0) THEN bid_size0 END AS bid_size,
  CASE WHEN isfinite(ask0) THEN ask0 END AS ask,
  CASE WHEN isfinite(ask_size0) THEN ask_size0 END AS ask_size
FROM n

-- The minute table over lake plus newly converted ticks and quotes.
WITH ticks_after_ingest AS (
  SELECT utc_now, symbol, price, size, side, source_file, row_in_file FROM trade_ticks
  UNION ALL
  SELECT utc_now, symbol, price, size, side, source_file, row_in_file FROM ({{new_lake_rows}}) AS n
),
quotes_after_ingest AS (
  SELECT utc_now, symbol, quote_dump, source_file, row_in_file FROM quote_dumps
  UNION ALL
  SELECT utc_now, symbol, quote_dump, source_file, row_in_file FROM ({{new_quote_rows}}) AS n
)
SELECT * FROM ({{minute_table_after_ingest}}) AS m

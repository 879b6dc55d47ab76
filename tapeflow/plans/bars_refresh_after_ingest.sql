-- Bars over the lake ticks plus the ticks of the files an ingest run converts.
WITH ticks_after_ingest AS (
  SELECT utc_now, symbol, price, size, side, source_file, row_in_file FROM trade_ticks
  UNION ALL
  SELECT utc_now, symbol, price, size, side, source_file, row_in_file FROM ({{new_lake_rows}}) AS n
)
SELECT * FROM ({{bars_1m:trade_ticks=ticks_after_ingest}}) AS b

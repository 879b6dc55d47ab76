-- Ticks whose price equals their minute's highest or lowest price.
WITH t AS ({{ticks_minutes}}),
hl AS (SELECT symbol, minute, max(price) AS hi, min(price) AS lo FROM t GROUP BY symbol, minute)
SELECT t.source_file, t.row_in_file, t.symbol, t.minute, t.utc_now, t.price, t.size, t.side,
  t.price = hl.hi AS at_high, t.price = hl.lo AS at_low
FROM t JOIN hl ON t.symbol = hl.symbol AND t.minute = hl.minute
WHERE t.price = hl.hi OR t.price = hl.lo

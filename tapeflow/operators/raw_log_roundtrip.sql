-- A faithful round trip returns each distinct lake tick unchanged.
SELECT DISTINCT source_file, row_in_file, utc_now, symbol, price, size, side FROM trade_ticks

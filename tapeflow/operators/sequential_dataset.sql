-- The minute table in (symbol, minute) order, as the sequential dataset exports it.
SELECT * FROM ({{minute_table}}) AS mt ORDER BY symbol, minute

-- Trade ticks with a symbol and a time, each with the start of its UTC minute.
SELECT *, make_timestamp((epoch_us(utc_now) // 60000000) * 60000000) AS minute
FROM trade_ticks
WHERE symbol IS NOT NULL AND utc_now IS NOT NULL

-- The first 20 minute-table rows in (symbol, minute) order.
WITH mt AS ({{minute_table}})
SELECT row_number() OVER (ORDER BY symbol, minute)::INTEGER AS row_no, symbol, minute, open_price, high_price,
  low_price, close_price, contracts_total, delta_contracts, quotes_count
FROM mt QUALIFY row_no <= 20

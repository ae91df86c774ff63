-- Staging view: upper-cased symbol, typed columns, no load stamp.
SELECT upper(symbol) AS symbol, price_date, open, high, low, close, adj_close, volume FROM stored_prices

-- Raw symbols whose latest bar is more than 7 days older than the table's latest bar.
WITH per_symbol AS (SELECT symbol, max(price_date) AS last_date FROM stored_prices GROUP BY symbol)
SELECT symbol, last_date,
       CAST(date_diff('day', last_date, (SELECT max(price_date) FROM stored_prices)) AS INTEGER) AS days_behind
FROM per_symbol
WHERE date_diff('day', last_date, (SELECT max(price_date) FROM stored_prices)) > 7

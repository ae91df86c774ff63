-- Runs of calendar days missing inside each raw symbol's span.
WITH days AS (SELECT DISTINCT symbol, price_date FROM stored_prices),
nxt AS (SELECT symbol, price_date, lead(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS next_date FROM days)
SELECT symbol, CAST(price_date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', price_date, next_date) - 1 AS INTEGER) AS gap_days
FROM nxt WHERE date_diff('day', price_date, next_date) > 1

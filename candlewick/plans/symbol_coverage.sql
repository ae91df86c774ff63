-- Per raw symbol: span, rows, distinct dates, missing days, NULL closes, latest stamp.
SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS rows,
       count(DISTINCT price_date) AS distinct_dates,
       date_diff('day', min(price_date), max(price_date)) + 1 - count(DISTINCT price_date) AS missing_days,
       count(*) FILTER (WHERE close IS NULL) AS null_close_rows, max(ingested_at) AS last_ingested_at
FROM stored_prices GROUP BY symbol

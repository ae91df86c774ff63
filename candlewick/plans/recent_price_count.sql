-- Raw rows dated on or after (day after the latest bar) minus 365 days.
WITH b AS (SELECT CAST(max(price_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM stored_prices)
SELECT as_of, CAST(as_of - INTERVAL 365 DAY AS DATE) AS window_start,
       (SELECT count(*) FROM stored_prices WHERE price_date >= CAST(as_of - INTERVAL 365 DAY AS DATE)) AS recent_rows
FROM b

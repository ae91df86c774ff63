-- Repeated non-NULL text history keys (symbol then ISO date) with their counts.
SELECT symbol || strftime(price_date, '%Y-%m-%d') AS unique_field, count(*) AS n_records
FROM stored_prices WHERE symbol || strftime(price_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1 HAVING count(*) > 1

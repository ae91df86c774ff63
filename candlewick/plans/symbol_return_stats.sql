-- Change of each close against the row before it, per upper-cased symbol.
WITH steps AS (
    SELECT upper(symbol) AS symbol, price_date, close,
           lag(close) OVER (PARTITION BY upper(symbol)
                            ORDER BY price_date, stored_prices.symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS p
    FROM stored_prices
),
returns AS (
    SELECT symbol, price_date,
           CASE WHEN p <> 0 THEN CAST(close - p AS DOUBLE) * 100 / CAST(p AS DOUBLE) END AS r
    FROM steps
)
SELECT symbol, max(price_date) AS last_date, count(r) AS returns,
       avg(r) AS mean_return_pct, stddev_samp(r) AS stddev_return_pct
FROM returns
GROUP BY symbol

-- Weekly candles: one stored row counts per upper-cased symbol and day.
WITH ranked AS (
    SELECT *, upper(symbol) AS staged,
           row_number() OVER (PARTITION BY upper(symbol), price_date
                              ORDER BY ingested_at DESC NULLS LAST, symbol DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                       high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM stored_prices
)
SELECT staged AS symbol, CAST(date_trunc('week', price_date) AS DATE) AS period_start,
       CAST(count(*) AS INTEGER) AS days,
       arg_min(open, price_date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, price_date) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume
FROM ranked
WHERE rn = 1
GROUP BY ALL

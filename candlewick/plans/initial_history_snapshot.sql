-- First snapshot: one open version per counted row of stored_prices.
WITH counted AS (
    SELECT DISTINCT s.symbol, s.price_date, s.open, s.high, s.low, s.close, s.adj_close, s.volume, s.ingested_at
    FROM stored_prices s
    JOIN (SELECT symbol, price_date, max(ingested_at) AS t FROM stored_prices GROUP BY symbol, price_date) m
      ON s.symbol = m.symbol AND s.price_date = m.price_date AND s.ingested_at = m.t
)
SELECT symbol, price_date, open, high, low, close, adj_close, volume, ingested_at, ingested_at AS updated_at, ingested_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
       md5(symbol || strftime(price_date, '%Y-%m-%d') || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM counted

-- Versions a snapshot would add, with the number of open versions each closes.
WITH counted AS (
    SELECT DISTINCT s.symbol, s.price_date, s.open, s.high, s.low, s.close, s.adj_close, s.volume, s.ingested_at
    FROM stored_prices s
    JOIN (SELECT symbol, price_date, max(ingested_at) AS t FROM stored_prices GROUP BY symbol, price_date) m
      ON s.symbol = m.symbol AND s.price_date = m.price_date AND s.ingested_at = m.t
),
open_versions AS (
    SELECT symbol, price_date, count(*) AS n_open, max(updated_at) AS u
    FROM price_versions WHERE valid_to IS NULL GROUP BY symbol, price_date
),
changes AS (
    SELECT c.*,
           CASE WHEN o.n_open IS NULL THEN 'insert'
                WHEN o.u IS NOT NULL AND c.ingested_at > o.u THEN 'update' END AS change_type,
           coalesce(o.n_open, 0) AS n_open
    FROM counted c LEFT JOIN open_versions o ON c.symbol = o.symbol AND c.price_date = o.price_date
)
SELECT change_type, symbol, price_date, ingested_at AS updated_at, md5(symbol || strftime(price_date, '%Y-%m-%d') || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       CASE WHEN change_type = 'update' THEN n_open ELSE 0 END AS closed
FROM changes WHERE change_type IS NOT NULL

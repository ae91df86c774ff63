-- History after one snapshot of stored_prices onto price_versions, by load stamp.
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
),
closing AS (SELECT DISTINCT symbol, price_date, ingested_at AS close_at FROM changes WHERE change_type = 'update')
SELECT v.symbol, v.price_date, v.open, v.high, v.low, v.close, v.adj_close, v.volume, v.ingested_at,
       v.updated_at, v.valid_from,
       CASE WHEN v.valid_to IS NULL THEN cl.close_at ELSE v.valid_to END AS valid_to, v.scd_id
FROM price_versions v
LEFT JOIN closing cl ON v.symbol = cl.symbol AND v.price_date = cl.price_date
UNION ALL
SELECT symbol, price_date, open, high, low, close, adj_close, volume, ingested_at, ingested_at AS updated_at, ingested_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
       md5(symbol || strftime(price_date, '%Y-%m-%d') || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM changes WHERE change_type IS NOT NULL

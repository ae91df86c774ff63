-- Keys where stored_prices and the open versions disagree.
WITH stored AS (SELECT symbol, price_date, max(ingested_at) AS t FROM stored_prices GROUP BY symbol, price_date),
open_versions AS (
    SELECT symbol, price_date, count(*) AS n_open, max(updated_at) AS u
    FROM price_versions WHERE valid_to IS NULL GROUP BY symbol, price_date
),
drift AS (
    SELECT DISTINCT s.symbol, s.price_date FROM stored_prices s
    WHERE NOT EXISTS (SELECT 1 FROM price_versions o
                      WHERE o.valid_to IS NULL AND o.symbol = s.symbol AND o.price_date = s.price_date AND s.open IS NOT DISTINCT FROM o.open AND s.high IS NOT DISTINCT FROM o.high AND s.low IS NOT DISTINCT FROM o.low AND s.close IS NOT DISTINCT FROM o.close AND s.adj_close IS NOT DISTINCT FROM o.adj_close AND s.volume IS NOT DISTINCT FROM o.volume)
),
keys AS (SELECT symbol, price_date FROM stored UNION SELECT symbol, price_date FROM open_versions),
classified AS (
    SELECT k.symbol, k.price_date,
           CASE WHEN s.symbol IS NOT NULL AND o.symbol IS NULL THEN 'new'
                WHEN s.symbol IS NULL AND o.symbol IS NOT NULL THEN 'orphan'
                WHEN s.t IS NOT NULL AND o.u IS NOT NULL AND s.t > o.u THEN 'pending'
                WHEN d.symbol IS NOT NULL THEN 'drift' END AS status
    FROM keys k
    LEFT JOIN stored s ON k.symbol = s.symbol AND k.price_date = s.price_date
    LEFT JOIN open_versions o ON k.symbol = o.symbol AND k.price_date = o.price_date
    LEFT JOIN drift d ON k.symbol = d.symbol AND k.price_date = d.price_date
)
SELECT symbol, price_date, status FROM classified WHERE status IS NOT NULL

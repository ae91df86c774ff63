-- Per day of versions opened: first versions, re-stamps of unchanged measures and
-- restatements.
WITH d AS (SELECT DISTINCT * FROM price_versions),
l AS (
    SELECT *,
           lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low,
           lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj_close, lag(volume) OVER w AS p_volume,
           row_number() OVER w AS rn
    FROM d
    WINDOW w AS (PARTITION BY symbol, price_date ORDER BY valid_from ASC NULLS FIRST, scd_id ASC NULLS FIRST)
),
k AS (
    SELECT valid_from,
           CASE WHEN rn = 1 THEN 'first'
                WHEN open IS NOT DISTINCT FROM p_open AND high IS NOT DISTINCT FROM p_high
                     AND low IS NOT DISTINCT FROM p_low AND close IS NOT DISTINCT FROM p_close
                     AND adj_close IS NOT DISTINCT FROM p_adj_close AND volume IS NOT DISTINCT FROM p_volume
                THEN 'restamp' ELSE 'restatement' END AS kind
    FROM l WHERE valid_from IS NOT NULL
)
SELECT CAST(valid_from AS DATE) AS version_date, count(*) AS opened,
       count(*) FILTER (WHERE kind = 'first') AS first_versions,
       count(*) FILTER (WHERE kind = 'restamp') AS restamps,
       count(*) FILTER (WHERE kind = 'restatement') AS restatements
FROM k GROUP BY CAST(valid_from AS DATE)

-- Distinct versions whose measures differ from the key's previous version.
WITH d AS (SELECT DISTINCT * FROM price_versions),
l AS (
    SELECT *,
           lag(open) OVER w AS p_open,
           lag(high) OVER w AS p_high,
           lag(low) OVER w AS p_low,
           lag(close) OVER w AS p_close,
           lag(adj_close) OVER w AS p_adj_close,
           lag(volume) OVER w AS p_volume,
           row_number() OVER w AS rn
    FROM d
    WINDOW w AS (PARTITION BY symbol, price_date ORDER BY valid_from ASC NULLS FIRST, scd_id ASC NULLS FIRST)
)
SELECT symbol, price_date, valid_from, p_close AS previous_close, close,
       list_filter([CASE WHEN open IS DISTINCT FROM p_open THEN 'open' END, CASE WHEN high IS DISTINCT FROM p_high THEN 'high' END, CASE WHEN low IS DISTINCT FROM p_low THEN 'low' END, CASE WHEN close IS DISTINCT FROM p_close THEN 'close' END, CASE WHEN adj_close IS DISTINCT FROM p_adj_close THEN 'adj_close' END, CASE WHEN volume IS DISTINCT FROM p_volume THEN 'volume' END], lambda x: x IS NOT NULL) AS changed
FROM l WHERE rn > 1 AND (open IS DISTINCT FROM p_open OR high IS DISTINCT FROM p_high OR low IS DISTINCT FROM p_low OR close IS DISTINCT FROM p_close OR adj_close IS DISTINCT FROM p_adj_close OR volume IS DISTINCT FROM p_volume)

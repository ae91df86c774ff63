-- Distinct versions per key in validity order, with the names of changed measures.
WITH versions AS (SELECT DISTINCT * FROM price_versions),
numbered AS (
    SELECT *, row_number() OVER w AS version,
           lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low,
           lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj_close, lag(volume) OVER w AS p_volume
    FROM versions
    WINDOW w AS (PARTITION BY symbol, price_date
                 ORDER BY valid_from ASC NULLS FIRST, scd_id ASC NULLS FIRST, valid_to ASC NULLS FIRST,
                          updated_at ASC NULLS FIRST, ingested_at ASC NULLS FIRST, open ASC NULLS FIRST,
                          high ASC NULLS FIRST, low ASC NULLS FIRST, close ASC NULLS FIRST,
                          adj_close ASC NULLS FIRST, volume ASC NULLS FIRST)
)
SELECT symbol, price_date, CAST(version AS INTEGER) AS version, valid_from, valid_to,
       open, high, low, close, adj_close, volume, scd_id,
       CASE WHEN version > 1 THEN list_filter([
           CASE WHEN open IS DISTINCT FROM p_open THEN 'open' END,
           CASE WHEN high IS DISTINCT FROM p_high THEN 'high' END,
           CASE WHEN low IS DISTINCT FROM p_low THEN 'low' END,
           CASE WHEN close IS DISTINCT FROM p_close THEN 'close' END,
           CASE WHEN adj_close IS DISTINCT FROM p_adj_close THEN 'adj_close' END,
           CASE WHEN volume IS DISTINCT FROM p_volume THEN 'volume' END], lambda name: name IS NOT NULL) END AS changed
FROM numbered

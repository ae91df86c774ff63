-- NULL count of every raw column and the total row count.
SELECT column_name, null_rows, total_rows FROM (
    SELECT 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS null_rows, count(*) AS total_rows FROM stored_prices
    UNION ALL SELECT 'price_date', count(*) FILTER (WHERE price_date IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'adj_close', count(*) FILTER (WHERE adj_close IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL), count(*) FROM stored_prices
    UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), count(*) FROM stored_prices
)

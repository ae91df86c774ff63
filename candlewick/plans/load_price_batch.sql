-- Raw table after the latest logical date's accepted files.
WITH typed AS (
    SELECT batch_file, batch_date, symbol,
           CASE WHEN regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) END AS price_date,
           try_cast(open AS DECIMAL(38,8)) AS open,
           try_cast(high AS DECIMAL(38,8)) AS high,
           try_cast(low AS DECIMAL(38,8)) AS low,
           try_cast(close AS DECIMAL(38,8)) AS close,
           try_cast(adj_close AS DECIMAL(38,8)) AS adj_close,
           try_cast(volume AS DECIMAL(38,8)) AS volume,
           CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?([+]00:00)?')
                THEN try_cast(regexp_replace(ingested_at, '[+]00:00$', '') AS TIMESTAMP) END AS ingested_at,
           (symbol IS NULL OR trim(symbol) = '' OR price_date IS NULL OR trim(price_date) = '') AS null_key,
           price_date AS date_text
    FROM price_loads
),
repeated AS (
    SELECT DISTINCT batch_file FROM typed WHERE NOT null_key
    GROUP BY batch_file, symbol, price_date HAVING count(*) > 1
),
verdicts AS (
    SELECT t.batch_file, min(t.batch_date) AS batch_date, count(*) AS rows,
           CASE WHEN bool_or(t.null_key) THEN 'null_key'
                WHEN bool_or(NOT t.null_key AND t.price_date IS NULL) THEN 'bad_date'
                WHEN max(r.batch_file) IS NOT NULL THEN 'repeated_key' END AS reason
    FROM typed t LEFT JOIN repeated r ON t.batch_file = r.batch_file
    GROUP BY t.batch_file
),
accepted AS (
    SELECT t.* FROM typed t JOIN verdicts v ON t.batch_file = v.batch_file WHERE v.reason IS NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, price_date ORDER BY batch_date DESC, batch_file DESC) AS rn
        FROM accepted WHERE batch_date = (SELECT max(batch_date) FROM price_loads)
    ) WHERE rn = 1
)
SELECT s.symbol, s.price_date,
       CASE WHEN l.symbol IS NOT NULL THEN l.open ELSE s.open END AS open,
       CASE WHEN l.symbol IS NOT NULL THEN l.high ELSE s.high END AS high,
       CASE WHEN l.symbol IS NOT NULL THEN l.low ELSE s.low END AS low,
       CASE WHEN l.symbol IS NOT NULL THEN l.close ELSE s.close END AS close,
       CASE WHEN l.symbol IS NOT NULL THEN l.adj_close ELSE s.adj_close END AS adj_close,
       CASE WHEN l.symbol IS NOT NULL THEN l.volume ELSE s.volume END AS volume,
       CASE WHEN l.symbol IS NOT NULL THEN l.ingested_at ELSE s.ingested_at END AS ingested_at
FROM stored_prices s
LEFT JOIN latest l ON s.symbol = l.symbol AND s.price_date = l.price_date
UNION ALL
SELECT l.symbol, l.price_date, l.open, l.high, l.low, l.close, l.adj_close, l.volume, l.ingested_at
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.symbol = l.symbol AND s.price_date = l.price_date)

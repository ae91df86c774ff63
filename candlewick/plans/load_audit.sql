-- Per landed file: rows, acceptance, reason, keys inserted and updated in replay order.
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
firsts AS (
    SELECT a.*, first_value(batch_file) OVER (PARTITION BY symbol, price_date ORDER BY batch_date, batch_file) AS first_file,
           EXISTS (SELECT 1 FROM stored_prices s WHERE s.symbol = a.symbol AND s.price_date = a.price_date) AS stored
    FROM accepted a
),
effects AS (
    SELECT batch_file,
           count(*) FILTER (WHERE NOT stored AND batch_file = first_file) AS inserted,
           count(*) FILTER (WHERE stored OR batch_file <> first_file) AS updated
    FROM firsts GROUP BY batch_file
)
SELECT v.batch_file, v.batch_date, v.rows, v.reason IS NULL AS accepted, v.reason,
       coalesce(e.inserted, 0) AS inserted, coalesce(e.updated, 0) AS updated
FROM verdicts v LEFT JOIN effects e ON v.batch_file = e.batch_file

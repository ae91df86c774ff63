-- Per landed batch file: rows, earliest and latest parsed load stamp, and the days
-- the latest stamp trails the file's logical date.
WITH typed AS (
    SELECT batch_file, batch_date,
           CASE WHEN regexp_full_match(ingested_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?([+]00:00)?')
                THEN try_cast(regexp_replace(ingested_at, '[+]00:00$', '') AS TIMESTAMP) END AS stamp
    FROM price_loads
)
SELECT batch_file, min(batch_date) AS batch_date, count(*) AS rows, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
       CAST(date_diff('day', CAST(max(stamp) AS DATE), min(batch_date)) AS INTEGER) AS stamp_lag_days
FROM typed GROUP BY batch_file

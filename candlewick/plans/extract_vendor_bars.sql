-- Cleaned nine-column bars of the counted runs' vendor files.
WITH counted_runs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY desk, run_date ORDER BY attempt DESC) AS rn FROM ingest_runs)
    WHERE rn = 1
),
counted_files AS (SELECT f.* FROM vendor_files f WHERE f.run_id IN (SELECT run_id FROM counted_runs)),
heads AS (
    SELECT file_id, run_id, symbol, fetched_at, header_group IS NULL AS flat, pos, header_group[pos] AS grp,
           CASE WHEN n = 'date' THEN 'price_date' ELSE n END AS name
    FROM (SELECT *, generate_subscripts(header, 1) AS pos FROM counted_files) h,
         LATERAL (SELECT replace(lower(regexp_replace(header[pos], '^\s+|\s+$', '', 'g')), ' ', '_') AS n)
),
own AS (SELECT file_id, coalesce(bool_or(grp = symbol), false) AS has_own FROM heads GROUP BY file_id),
taken AS (
    SELECT h.* FROM heads h JOIN own o ON h.file_id = o.file_id
    WHERE h.flat OR NOT o.has_own OR h.grp = '' OR h.grp = h.symbol
),
layout AS (
    SELECT file_id, count(*) <> count(DISTINCT name) AS repeated,
           NOT (bool_or(name = 'price_date') AND bool_or(name = 'open') AND bool_or(name = 'high')
                AND bool_or(name = 'low') AND bool_or(name = 'close')) AS missing,
           min(pos) FILTER (WHERE name = 'price_date') AS p_date,
           min(pos) FILTER (WHERE name = 'open') AS p_open,
           min(pos) FILTER (WHERE name = 'high') AS p_high,
           min(pos) FILTER (WHERE name = 'low') AS p_low,
           min(pos) FILTER (WHERE name = 'close') AS p_close,
           min(pos) FILTER (WHERE name = 'adj_close') AS p_adj_close,
           min(pos) FILTER (WHERE name = 'volume') AS p_volume
    FROM taken GROUP BY file_id
),
located AS (
    SELECT f.file_id, f.run_id, f.symbol, f.fetched_at, r.row_no, r.cells, l.*, r.cells[l.p_date] AS date_cell
    FROM vendor_rows r JOIN layout l ON r.file_id = l.file_id JOIN counted_files f ON f.file_id = r.file_id
    WHERE NOT l.repeated AND NOT l.missing
),
bad AS (
    SELECT DISTINCT file_id FROM located
    WHERE date_cell IS NOT NULL
      AND NOT (regexp_full_match(date_cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00[+]00:00)?')
               AND try_strptime(substr(date_cell, 1, 10), '%Y-%m-%d') IS NOT NULL)
),
extracted AS (
    SELECT run_id, symbol, CAST(try_strptime(substr(date_cell, 1, 10), '%Y-%m-%d') AS DATE) AS price_date,
           try_cast(cells[p_open] AS DECIMAL(38,8)) AS open,
           try_cast(cells[p_high] AS DECIMAL(38,8)) AS high,
           try_cast(cells[p_low] AS DECIMAL(38,8)) AS low,
           try_cast(cells[p_close] AS DECIMAL(38,8)) AS close,
           CASE WHEN p_adj_close IS NULL THEN try_cast(cells[p_close] AS DECIMAL(38,8))
                ELSE try_cast(cells[p_adj_close] AS DECIMAL(38,8)) END AS adj_close,
           CASE WHEN p_volume IS NULL THEN CAST(0 AS DECIMAL(38,8))
                ELSE try_cast(cells[p_volume] AS DECIMAL(38,8)) END AS volume,
           fetched_at AS ingested_at, file_id
    FROM located
    WHERE date_cell IS NOT NULL AND file_id NOT IN (SELECT file_id FROM bad)
)
SELECT run_id, symbol, price_date, open, high, low, close, adj_close, volume, ingested_at FROM extracted

-- Each run's ticker setting split, trimmed, upper-cased, blanks dropped, repeats kept.
WITH requested AS (
    SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY i) AS INTEGER) AS position, symbol
    FROM (
        SELECT run_id, i, upper(regexp_replace(parts[i], '^\s+|\s+$', '', 'g')) AS symbol
        FROM (SELECT run_id, parts, generate_subscripts(parts, 1) AS i
              FROM (SELECT run_id, string_split(ticker_list, ',') AS parts FROM ingest_runs))
    ) WHERE symbol <> ''
)
SELECT run_id, position, symbol FROM requested

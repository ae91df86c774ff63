-- Keys whose versions break the type-2 rules.  Overlaps are found by pairing the
-- versions of a key, which suits the small tables it is checked on.
WITH v AS (
    SELECT row_number() OVER () AS rid, p AS whole, symbol, price_date, valid_from, valid_to,
           coalesce(valid_to, TIMESTAMP '9999-12-31') AS end_at
    FROM price_versions p
),
overlapping AS (
    SELECT DISTINCT a.rid, a.symbol, a.price_date
    FROM v a JOIN v b ON a.symbol = b.symbol AND a.price_date = b.price_date AND a.rid <> b.rid
    WHERE a.valid_from IS NOT NULL AND b.valid_from IS NOT NULL
      AND ((a.valid_from < a.end_at AND b.valid_from < b.end_at
            AND a.valid_from < b.end_at AND b.valid_from < a.end_at)
           OR a.whole IS NOT DISTINCT FROM b.whole)
)
SELECT symbol, price_date, 'many_open' AS problem, count(*) AS versions
FROM price_versions WHERE valid_to IS NULL GROUP BY symbol, price_date HAVING count(*) > 1
UNION ALL
SELECT symbol, price_date, 'overlap', count(*) FROM overlapping GROUP BY symbol, price_date
UNION ALL
SELECT symbol, price_date, 'bad_interval', count(*) FROM price_versions
WHERE valid_to <= valid_from GROUP BY symbol, price_date
UNION ALL
SELECT symbol, price_date, 'null_from', count(*) FROM price_versions
WHERE valid_from IS NULL GROUP BY symbol, price_date

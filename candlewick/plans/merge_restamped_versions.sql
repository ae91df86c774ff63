-- The history with each chain of adjoining versions of equal measures joined into one.
WITH versions AS (
    SELECT DISTINCT *, valid_from IS NULL OR coalesce(valid_to <= valid_from, FALSE) AS never_valid
    FROM price_versions
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, price_date, never_valid
        ORDER BY valid_from NULLS FIRST, valid_to NULLS LAST, scd_id NULLS FIRST, updated_at NULLS FIRST,
                 ingested_at NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                 adj_close NULLS FIRST, volume NULLS FIRST) AS n
    FROM versions
),
linked AS (
    SELECT v.*, (p.n IS NULL)::INTEGER AS starts
    FROM numbered v
    LEFT JOIN numbered p
        ON p.symbol IS NOT DISTINCT FROM v.symbol AND p.price_date IS NOT DISTINCT FROM v.price_date
        AND NOT v.never_valid AND NOT p.never_valid AND p.n = v.n - 1 AND p.valid_to = v.valid_from
        AND p.open IS NOT DISTINCT FROM v.open AND p.high IS NOT DISTINCT FROM v.high
        AND p.low IS NOT DISTINCT FROM v.low AND p.close IS NOT DISTINCT FROM v.close
        AND p.adj_close IS NOT DISTINCT FROM v.adj_close AND p.volume IS NOT DISTINCT FROM v.volume
),
chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY symbol, price_date, never_valid ORDER BY n) AS chain
    FROM linked
)
SELECT symbol, price_date, open, high, low, close, adj_close, volume, ingested_at, updated_at,
       first_value(valid_from) OVER (PARTITION BY symbol, price_date, never_valid, chain ORDER BY n) AS valid_from,
       valid_to, scd_id
FROM chained
QUALIFY row_number() OVER (PARTITION BY symbol, price_date, never_valid, chain ORDER BY n DESC) = 1

-- Staged rows in feature order per upper-cased symbol; closes as integers in units
-- of 1e-8 so means and momentum round half up exactly: mean x 1e12 is
-- (2 s 1e4 + n) // 2n and momentum x 1e13 is sign(d) ((2 |d| 1e15 + p) // 2p).
WITH staged AS (
    SELECT upper(symbol) AS symbol, price_date, close, symbol AS raw_symbol, ingested_at,
           CAST(close * 100000000 AS HUGEINT) AS c8
    FROM stored_prices
),
framed AS (
    SELECT *,
        sum(c8) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
        count(c8) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
        sum(c8) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
        count(c8) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
        sum(c8) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
        count(c8) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
        lag(c8, 5) OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS p8,
        row_number() OVER (PARTITION BY symbol ORDER BY price_date, raw_symbol, close ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS seq
    FROM staged
),
scaled AS (
    SELECT *,
        (CASE WHEN n5 > 0 THEN sign(s5) * ((2 * abs(s5) * 10000::HUGEINT + n5) // (2 * n5)) END) AS m5, (CASE WHEN n20 > 0 THEN sign(s20) * ((2 * abs(s20) * 10000::HUGEINT + n20) // (2 * n20)) END) AS m20, (CASE WHEN n50 > 0 THEN sign(s50) * ((2 * abs(s50) * 10000::HUGEINT + n50) // (2 * n50)) END) AS m50,
        CASE WHEN c8 IS NOT NULL AND p8 IS NOT NULL AND p8 <> 0
             THEN sign(c8 - p8) * ((2 * abs(c8 - p8) * 1000000000000000::HUGEINT + abs(p8)) // (2 * abs(p8))) * sign(p8) END AS mom
    FROM framed
),
features AS (
    SELECT symbol, price_date, close,
        CAST((CASE WHEN m5 < 0 THEN '-' ELSE '' END) || CAST(abs(m5) // 1000000000000::HUGEINT AS VARCHAR) || '.' || lpad(CAST(abs(m5) % 1000000000000::HUGEINT AS VARCHAR), 12, '0') AS DECIMAL(38,12)) AS sma_5, CAST((CASE WHEN m20 < 0 THEN '-' ELSE '' END) || CAST(abs(m20) // 1000000000000::HUGEINT AS VARCHAR) || '.' || lpad(CAST(abs(m20) % 1000000000000::HUGEINT AS VARCHAR), 12, '0') AS DECIMAL(38,12)) AS sma_20, CAST((CASE WHEN m50 < 0 THEN '-' ELSE '' END) || CAST(abs(m50) // 1000000000000::HUGEINT AS VARCHAR) || '.' || lpad(CAST(abs(m50) % 1000000000000::HUGEINT AS VARCHAR), 12, '0') AS DECIMAL(38,12)) AS sma_50,
        CAST((CASE WHEN mom < 0 THEN '-' ELSE '' END) || CAST(abs(mom) // 10000000000000::HUGEINT AS VARCHAR) || '.' || lpad(CAST(abs(mom) % 10000000000000::HUGEINT AS VARCHAR), 13, '0') AS DECIMAL(38,13)) AS momentum_5d_pct,
        CAST(CASE WHEN m5 IS NOT NULL AND m20 IS NOT NULL AND m5 > m20 THEN 1 ELSE 0 END AS INTEGER) AS bull_signal_cross,
        raw_symbol, ingested_at, seq
    FROM scaled
)
, flagged AS (
    SELECT *, lag(bull_signal_cross) OVER (PARTITION BY symbol ORDER BY seq) AS prev FROM features
)
SELECT symbol, price_date, close, CASE WHEN bull_signal_cross = 1 THEN 'up' ELSE 'down' END AS direction
FROM flagged WHERE prev IS NOT NULL AND prev <> bull_signal_cross

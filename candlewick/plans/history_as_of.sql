-- Versions current at 2026-12-27 12:00:00.
SELECT symbol, price_date, open, high, low, close, adj_close, volume, valid_from, valid_to, scd_id
FROM price_versions
WHERE valid_from IS NOT NULL AND valid_from <= TIMESTAMP '2026-12-27 12:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-12-27 12:00:00')

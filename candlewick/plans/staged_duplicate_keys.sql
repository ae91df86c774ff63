-- Staged keys held by more than one raw row, as a verdict.
SELECT count(*) AS failures, count(*) <> 0 AS should_warn, count(*) <> 0 AS should_error
FROM (SELECT upper(symbol), price_date FROM stored_prices GROUP BY 1, 2 HAVING count(*) > 1)

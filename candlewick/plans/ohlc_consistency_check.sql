-- Raw bars breaking open/high/low/close invariants, one row per bar and problem.
SELECT symbol, price_date, open, high, low, close, volume, problem FROM (
    SELECT *, 'high_below_low' AS problem FROM stored_prices WHERE high < low
    UNION ALL
    SELECT *, 'open_outside_range' FROM stored_prices WHERE open < low OR open > high
    UNION ALL
    SELECT *, 'close_outside_range' FROM stored_prices WHERE close < low OR close > high
    UNION ALL
    SELECT *, 'negative_price' FROM stored_prices WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0
    UNION ALL
    SELECT *, 'negative_volume' FROM stored_prices WHERE volume < 0
)

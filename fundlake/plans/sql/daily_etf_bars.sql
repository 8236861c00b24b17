-- The fund bars that the daily job adds.
-- uses: new_daily_bars, first_amounts
SELECT date, symbol, round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high,
    round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close, coalesce(volume, 0) AS volume,
    if(feed.code IS NULL, 0, feed.amount) AS amount, preclose, pct_chg, false AS is_st, limit_up, limit_down
FROM new_daily_bars LEFT JOIN first_amounts AS feed USING (code, date)
WHERE rule IS NULL

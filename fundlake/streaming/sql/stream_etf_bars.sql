-- The bar table once all payloads have been streamed.
-- uses: quote_bars, trading_days, first_amounts
WITH quoted AS (
    SELECT * REPLACE (start_date AS date) FROM quote_bars
    WHERE daily AND is_fund AND fq_type = '' AND pos = 0
    QUALIFY row_number() OVER (PARTITION BY code, start_date ORDER BY seq DESC) = 1
), linked AS (
    SELECT bar.*, coalesce(round_even(earlier.close * 1e4, 0) / 1e4, stored.close) AS preclose
    FROM quoted AS bar
    JOIN trading_days USING (date)
    LEFT JOIN stored_bars AS stored ON stored.symbol = bar.symbol AND stored.date = prev_date
    LEFT JOIN quoted AS earlier ON earlier.symbol = bar.symbol AND earlier.date = prev_date
), derived AS (
    SELECT *, left(code, 2) IN ('15', '58') AS wide,
        round_even((close / preclose - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS pct_chg,
        round_even(preclose * if(wide, 1.2e0, 1.1e0) * 1e3, 0) / 1e3 AS limit_up,
        round_even(preclose * if(wide, 0.8e0, 0.9e0) * 1e3, 0) / 1e3 AS limit_down
    FROM linked
)
SELECT date, symbol, round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high,
    round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close, coalesce(volume, 0) AS volume,
    if(feed.code IS NULL, 0, feed.amount) AS amount, preclose, pct_chg, false AS is_st, limit_up, limit_down
FROM derived LEFT JOIN first_amounts AS feed USING (code, date)
WHERE sound_prices AND coalesce(volume, 0) >= 0 AND (
    preclose IS NULL
    OR preclose <> 0 AND abs(pct_chg) <= if(wide, 20.5, 10.5)
    AND round_even(close * 1e4, 0) / 1e4 BETWEEN limit_down - 0.01 AND limit_up + 0.01
)

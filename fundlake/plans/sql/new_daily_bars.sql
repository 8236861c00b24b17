-- The daily bars that are not stored yet, with previous close, limits and the first rule that each breaks.
-- uses: quote_bars, trading_days
WITH quoted AS (
    SELECT * REPLACE (start_date AS date) FROM quote_bars
    WHERE daily AND is_fund AND fq_type = '' AND pos = 0 AND symbol IN (SELECT symbol FROM stored_bars)
    QUALIFY row_number() OVER (PARTITION BY code, start_date ORDER BY seq) = 1
), linked AS (
    SELECT bar.*, coalesce(stored.close, round_even(earlier.close * 1e4, 0) / 1e4) AS preclose
    FROM (SELECT * FROM quoted ANTI JOIN stored_bars USING (date, symbol)) AS bar
    JOIN trading_days USING (date)
    LEFT JOIN stored_bars AS stored ON stored.symbol = bar.symbol AND stored.date = prev_date
    LEFT JOIN quoted AS earlier ON earlier.symbol = bar.symbol AND earlier.date = prev_date
)
SELECT *, left(code, 2) IN ('15', '58') AS wide,
    round_even((close / preclose - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS pct_chg,
    round_even(preclose * if(wide, 1.2e0, 1.1e0) * 1e3, 0) / 1e3 AS limit_up,
    round_even(preclose * if(wide, 0.8e0, 0.9e0) * 1e3, 0) / 1e3 AS limit_down,
    CASE
        WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'C1'
        WHEN high < low THEN 'C2'
        WHEN volume < 0 THEN 'C3'
        WHEN preclose = 0 OR abs(pct_chg) > if(wide, 20.5, 10.5) THEN 'C5'
        WHEN NOT sound_prices THEN 'C7'
        WHEN round_even(close * 1e4, 0) / 1e4 NOT BETWEEN limit_down - 0.01 AND limit_up + 0.01 THEN 'V1'
    END AS rule
FROM linked

-- The premiums of the requested days after their bars and NAVs are loaded.
-- uses: daily_etf_bars, daily_nav, requested_days
WITH bars AS (
    SELECT * FROM stored_bars UNION ALL SELECT * FROM daily_etf_bars
), navs AS (
    SELECT * FROM stored_nav ANTI JOIN daily_nav USING (date, symbol) UNION ALL SELECT * FROM daily_nav
)
SELECT date, symbol, close, nav, round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS premium_rate
FROM bars JOIN navs USING (date, symbol)
WHERE nav > 0 AND abs(premium_rate) <= 50 AND date IN (SELECT date FROM requested_days)

-- The NAVs that the daily job writes.
-- uses: accepted_navs, trading_days
SELECT date, symbol, nav, acc_nav
FROM accepted_navs
WHERE daily AND start_date IN (SELECT date FROM trading_days) AND symbol IN (SELECT symbol FROM stored_bars)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC, pos DESC) = 1

-- Coverage of the live funds per trading day, found by listing every live fund on every day.
-- uses: refresh_metadata, snapshot_bars, trading_days
WITH days AS (
    SELECT date FROM trading_days
    WHERE date BETWEEN (SELECT min(date) FROM stored_bars) AND (SELECT max(date) FROM stored_bars)
), live AS (
    SELECT date, symbol FROM days JOIN refresh_metadata
        ON date >= coalesce(list_date, '-infinity') AND date < coalesce(delist_date, 'infinity')
), covered AS (
    SELECT date, count(live.symbol) AS live_funds, count(close) AS with_bar,
        count(*) FILTER (amount > 0) AS with_amount, count(nav) AS with_nav
    FROM days LEFT JOIN live USING (date) LEFT JOIN snapshot_bars USING (date, symbol) LEFT JOIN stored_nav USING (date,
        symbol)
    GROUP BY date
)
SELECT *, (SELECT count(*) FROM stored_bars AS bar WHERE bar.date = covered.date) - with_bar AS stray_bars
FROM covered

-- Twenty-bar indicators for every stored bar.
-- uses: snapshot_bars
WITH measured AS (
    SELECT date, symbol, avg(close) OVER recent AS mean_close, max(high) OVER recent AS highest,
        min(low) OVER recent AS lowest,
        stddev_samp(pct_chg) OVER recent AS volatility, volume / nullif(avg(volume) OVER recent, 0) AS volume_ratio
    FROM snapshot_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER recent = 20
)
SELECT * FROM (SELECT date, symbol FROM stored_bars) LEFT JOIN measured USING (date, symbol)

-- The bars whose three candidate previous closes differ.
-- uses: snapshot_bars, trading_days
WITH linked AS (
    SELECT date, symbol, preclose, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS row_close,
        (SELECT max(day.date) FROM trading_days AS day
            WHERE day.date BETWEEN bar.date - 10 AND bar.date - 1) AS prev_date
    FROM snapshot_bars AS bar
)
SELECT bar.date, bar.symbol, bar.preclose, row_close, earlier.close AS calendar_close
FROM linked AS bar LEFT JOIN stored_bars AS earlier ON earlier.symbol = bar.symbol AND earlier.date = prev_date
WHERE bar.preclose IS DISTINCT FROM row_close OR row_close IS DISTINCT FROM earlier.close

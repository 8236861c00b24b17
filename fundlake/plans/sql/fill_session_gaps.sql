-- Every missed session with the bar that fills it, if either vendor has one.
-- uses: trading_days, accepted_history_bars, load_tabular_etf, first_amounts
WITH expected AS (
    SELECT date, symbol
    FROM (SELECT symbol, min(date) AS earliest, max(date) AS latest FROM stored_bars GROUP BY symbol)
    JOIN trading_days ON date BETWEEN earliest AND latest
    WHERE date IN (SELECT date FROM stored_bars)
), offers AS (
    SELECT *
    FROM (SELECT 'kline' AS source, * FROM accepted_history_bars UNION ALL SELECT 'tabular', * FROM load_tabular_etf)
    QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY source) = 1
), repaired AS (
    SELECT offers.* REPLACE (coalesce(feed.amount, offers.amount) AS amount)
    FROM offers LEFT JOIN first_amounts AS feed
        ON feed.code = split_part(symbol, '.', 1) AND feed.date = offers.date AND offers.amount = 0 AND feed.amount > 0
)
SELECT * REPLACE (coalesce(source, 'none') AS source)
FROM (SELECT * FROM expected ANTI JOIN stored_bars USING (date, symbol)) LEFT JOIN repaired USING (date, symbol)

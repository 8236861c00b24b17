-- Every stored NAV on the trading calendar.
-- uses: trading_days
SELECT date, symbol, date IN (SELECT date FROM trading_days) AS is_trading,
    (SELECT max(day.date) FROM trading_days AS day
        WHERE day.date BETWEEN nav.date - 10 AND nav.date - 1) AS prev_trading_day,
    coalesce((SELECT max(day.date) FROM trading_days AS day WHERE day.date BETWEEN nav.date - 9 AND nav.date),
        date) AS latest_trading_day
FROM stored_nav AS nav

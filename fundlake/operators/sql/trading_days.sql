-- Each trading day with its previous one, if that is at most ten days back.
SELECT date, CASE WHEN date - lag(date) OVER days <= 10 THEN lag(date) OVER days END AS prev_date
FROM trade_calendar
WHERE is_trading
WINDOW days AS (ORDER BY date)

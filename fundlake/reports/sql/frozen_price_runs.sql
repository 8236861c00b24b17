-- The runs of two or more bars that repeat the close before them.
WITH marked AS (
    SELECT *, coalesce(close = lag(close) OVER (PARTITION BY symbol ORDER BY date) AND high = low, false) AS frozen
    FROM stored_bars
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, close, count(*) AS bars,
    count(*) FILTER (volume > 0) AS traded_bars
FROM (SELECT *, count(*) FILTER (NOT frozen) OVER (PARTITION BY symbol ORDER BY date) AS run FROM marked)
WHERE frozen
GROUP BY symbol, close, run
HAVING bars >= 2

-- The runs of closes at a price limit.
-- uses: snapshot_bars
WITH sided AS (
    SELECT *, CASE WHEN close >= limit_up THEN 'up' WHEN close <= limit_down THEN 'down' END AS side FROM snapshot_bars
), turns AS (
    SELECT *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol ORDER BY date) AS turned FROM sided
), numbered AS (
    SELECT *, count(*) FILTER (turned) OVER (PARTITION BY symbol ORDER BY date) AS run FROM turns
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, side, count(*) AS bars,
    arg_max(close, date) AS last_close
FROM numbered
WHERE side IS NOT NULL
GROUP BY symbol, side, run

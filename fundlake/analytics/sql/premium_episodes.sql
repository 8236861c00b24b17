-- The runs of three or more premiums beyond one point.
-- uses: stored_premiums
WITH sided AS (
    SELECT *, CASE WHEN premium_rate > 1 THEN 'premium' WHEN premium_rate < -1 THEN 'discount' END AS side
    FROM stored_premiums
), turns AS (
    SELECT *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol ORDER BY date) AS turned FROM sided
), numbered AS (
    SELECT *, count(*) FILTER (turned) OVER (PARTITION BY symbol ORDER BY date) AS run FROM turns
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, side, count(*) AS days,
    if(side = 'premium', max(premium_rate), min(premium_rate)) AS peak_rate
FROM numbered
WHERE side IS NOT NULL
GROUP BY symbol, side, run
HAVING days >= 3

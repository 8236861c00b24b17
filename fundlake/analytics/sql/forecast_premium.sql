-- The regression of each fund's premium on the one before.
-- uses: stored_premiums
WITH fits AS (
    SELECT symbol, count(before) AS pairs, regr_slope(premium_rate, before) AS slope,
        regr_intercept(premium_rate, before) AS intercept, max(date) AS last_date,
        arg_max(premium_rate, date) AS last_rate
    FROM (SELECT *, lag(premium_rate) OVER (PARTITION BY symbol ORDER BY date) AS before FROM stored_premiums)
    GROUP BY symbol
    HAVING pairs >= 30 AND count(DISTINCT before) > 1
)
SELECT symbol, pairs, slope, intercept, CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5e0) / ln(slope) END AS half_life,
    last_date, intercept + slope * last_rate AS forecast
FROM fits

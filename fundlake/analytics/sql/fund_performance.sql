-- Growth, drawdown and volatility per fund and year.
-- uses: snapshot_bars
WITH grown AS (
    SELECT symbol, date, year(date)::INTEGER AS year, pct_chg,
        product(1 + pct_chg / 100) OVER (PARTITION BY symbol, year(date) ORDER BY date) AS value
    FROM snapshot_bars
    WHERE pct_chg > -100
)
SELECT symbol, year, count(*) AS days, arg_max(value, date) AS growth, min(value / peak) AS trough_ratio,
    stddev_samp(pct_chg) * sqrt(243) AS volatility
FROM (SELECT *, greatest(max(value) OVER (PARTITION BY symbol, year ORDER BY date), 1) AS peak FROM grown)
GROUP BY symbol, year

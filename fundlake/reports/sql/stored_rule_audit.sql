-- Per fund, the stored bars that break a rule or have stale price limits.
-- uses: snapshot_bars
WITH checked AS (
    SELECT *, left(symbol, 2) IN ('15', '58') AS wide, round_even(preclose * 1e4, 0) / 1e4 AS base,
        round_even(base * CASE WHEN wide THEN 1.2e0 WHEN is_st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS up,
        round_even(base * CASE WHEN wide THEN 0.8e0 WHEN is_st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS down
    FROM snapshot_bars
), findings AS (
    SELECT date, symbol,
        CASE
            WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'C1'
            WHEN high < low THEN 'C2'
            WHEN volume < 0 OR amount < 0 THEN 'C3'
            WHEN NOT regexp_full_match(split_part(symbol, '.', 1), '\d{6}') THEN 'C4'
            WHEN abs(pct_chg) > if(wide, 20.5, 10.5) THEN 'C5'
            WHEN preclose > 0 AND abs(pct_chg - (close - preclose) / preclose * 100) > 1 THEN 'C6'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'C7'
            WHEN round_even(close * 1e4, 0) / 1e4 NOT BETWEEN down - 0.01 AND up + 0.01 THEN 'V1'
        END AS rule,
        limit_up IS DISTINCT FROM up OR limit_down IS DISTINCT FROM down AS stale_limits
    FROM checked
)
SELECT symbol, count(*) AS bars, count(rule) AS rule_breaks, count(*) FILTER (stale_limits) AS stale_limits,
    min(date) FILTER (rule IS NOT NULL OR stale_limits) AS first_finding
FROM findings
GROUP BY symbol

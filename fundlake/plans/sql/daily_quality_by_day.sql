-- Drops per trade date among the daily job's new bars.
-- uses: new_daily_bars
SELECT date, count(*) AS input_count,
    count(*) FILTER (rule = 'C1') AS c1, count(*) FILTER (rule = 'C2') AS c2,
    count(*) FILTER (rule = 'C3') AS c3, count(*) FILTER (rule = 'C5') AS c5,
    count(*) FILTER (rule = 'C7') AS c7, count(*) FILTER (rule = 'V1') AS v1,
    count(*) FILTER (rule IS NULL) AS pass_count, count(*) FILTER (coalesce(rule, 'V1') = 'V1' AND volume = 0) AS w2
FROM new_daily_bars
GROUP BY date

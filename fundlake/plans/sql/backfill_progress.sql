-- What each unfinished fund gives to each resumable job, and its batch of fifty.
-- uses: backfill_funds, history_etf_bars, history_adjust_factors, history_nav
WITH given AS (
    SELECT job, left(symbol, 6) AS code, count(*) AS written, min(date) AS first_date, max(date) AS last_date
    FROM (
        SELECT 'etf_daily' AS job, symbol, date FROM history_etf_bars
        UNION ALL SELECT 'adjust_factor', symbol, date FROM history_adjust_factors
        UNION ALL SELECT 'etf_nav', symbol, date FROM history_nav
    )
    GROUP BY ALL
), batched AS (
    SELECT *, ((row_number() OVER (PARTITION BY job ORDER BY code) - 1) // 50 + 1)::INTEGER AS batch FROM given
)
SELECT job, code, batch, coalesce(written, 0) AS record_count, first_date, last_date
FROM backfill_funds LEFT JOIN batched USING (job, code)
WHERE NOT finished

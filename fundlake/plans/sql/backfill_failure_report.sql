-- Finished, loaded and failed funds per resumable job.
-- uses: backfill_funds, history_etf_bars, history_adjust_factors, history_nav
WITH written AS (
    SELECT 'etf_daily' AS job, left(symbol, 6) AS code FROM history_etf_bars
    UNION SELECT 'adjust_factor', left(symbol, 6) FROM history_adjust_factors
    UNION SELECT 'etf_nav', left(symbol, 6) FROM history_nav
), states AS (
    SELECT job, code, CASE WHEN finished THEN 'finished' WHEN written.code IS NULL THEN 'failed'
        ELSE 'loaded' END AS state
    FROM backfill_funds LEFT JOIN written USING (job, code)
)
SELECT job, count(code) AS funds, count(*) FILTER (state = 'finished') AS finished,
    count(*) FILTER (state = 'loaded') AS loaded, count(*) FILTER (state = 'failed') AS failed,
    coalesce(array_to_string(min(code, 20) FILTER (state = 'failed'), ','), '') AS failed_codes
FROM (SELECT unnest(['etf_daily', 'adjust_factor', 'etf_nav']) AS job) LEFT JOIN states USING (job)
GROUP BY job

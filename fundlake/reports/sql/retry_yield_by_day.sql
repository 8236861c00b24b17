-- How the daily quote requests of each trade date were answered.
-- uses: quote_entries
WITH requests AS (
    SELECT start_date AS date, first(coalesce(len(series) > 0, false) ORDER BY seq) AS first_worked,
        first(make_timestamp(epoch_us(fetched_at)) ORDER BY seq) FILTER (len(series) > 0) AS answered_at
    FROM quote_entries
    WHERE start_date = end_date AND fq_type IN ('', 'qfq', 'hfq')
    GROUP BY start_date, code, fq_type
)
SELECT date, count(*) AS requests, count(*) FILTER (first_worked) AS at_once,
    count(answered_at) FILTER (NOT first_worked) AS on_retry, count(*) - count(answered_at) AS never,
    max(answered_at) FILTER (NOT first_worked) AS last_recovery_at
FROM requests
GROUP BY date

-- The bursts of three or more failed quote requests.
-- uses: quote_entries
WITH failures AS (
    SELECT code, make_timestamp(epoch_us(fetched_at)) AS failed_at, count(*) AS at_once FROM quote_entries
    WHERE NOT has_entry GROUP BY ALL
), paused AS (
    SELECT *, failed_at > lag(failed_at) OVER (PARTITION BY code ORDER BY failed_at) + INTERVAL 30 MINUTE AS after_pause
    FROM failures
)
SELECT code, min(failed_at) AS first_at, max(failed_at) AS last_at, sum(at_once)::BIGINT AS failures
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY code ORDER BY failed_at) AS burst FROM paused)
GROUP BY code, burst
HAVING failures >= 3

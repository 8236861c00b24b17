-- The closes that changed between deliveries.
-- uses: quote_bars
SELECT code, date, count(*) AS versions, count(*) FILTER (close <> before) AS changes,
    first(close ORDER BY seq, pos) AS first_close, last(close ORDER BY seq, pos) AS last_close
FROM (
    SELECT *, lag(close) OVER (PARTITION BY code, date ORDER BY seq, pos) AS before
    FROM quote_bars
    WHERE fq_type = '' AND date IS NOT NULL AND close IS NOT NULL
)
GROUP BY code, date
HAVING changes > 0

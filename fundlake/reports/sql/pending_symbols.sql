-- The stored funds that lack a bar on a requested day.
-- uses: requested_days
WITH wanted AS (
    SELECT symbol, unnest((SELECT list(date) FROM requested_days)) AS date
    FROM (SELECT DISTINCT symbol FROM stored_bars)
)
SELECT wanted.date, wanted.symbol, prev_date, prev_date IS NOT NULL AND earlier.date IS NULL AS needs_prev_close
FROM (SELECT * FROM wanted ANTI JOIN stored_bars USING (date, symbol)) AS wanted
JOIN requested_days USING (date)
LEFT JOIN stored_bars AS earlier ON earlier.symbol = wanted.symbol AND earlier.date = prev_date

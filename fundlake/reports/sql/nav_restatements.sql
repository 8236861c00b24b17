-- The NAVs that changed between deliveries.
-- uses: nav_rows
SELECT code, date, count(*) AS versions, count(*) FILTER (nav <> before) AS changes,
    first(nav ORDER BY seq, pos) AS first_nav, last(nav ORDER BY seq, pos) AS last_nav
FROM (
    SELECT *, lag(nav) OVER (PARTITION BY code, date ORDER BY seq, pos) AS before
    FROM nav_rows
    WHERE date IS NOT NULL AND nav IS NOT NULL
)
GROUP BY code, date
HAVING changes > 0

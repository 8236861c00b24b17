-- The NAV pages that never landed whole.
WITH landed AS (
    SELECT *, TRY_CAST(regexp_extract(payload, 'pages:(\d+)', 1) AS INTEGER) AS stated FROM nav_pages
), expected AS (
    SELECT *, unnest(generate_series(1, pages))::INTEGER AS page
    FROM (SELECT code, start_date, end_date, greatest(arg_max(stated, seq), 1) AS pages FROM landed GROUP BY ALL)
)
SELECT code, start_date, end_date, page, pages, count(seq) AS attempts
FROM expected LEFT JOIN landed USING (code, start_date, end_date, page)
GROUP BY ALL
HAVING count(stated) = 0

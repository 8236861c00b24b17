-- Every NAV row of every page, uncleaned.
WITH pattern AS (
    SELECT *, regexp_extract_all(
        payload, '<tr>\s*<td>(\d{4}-\d{2}-\d{2})</td>\s*<td[^>]*>([\d.]+)</td>\s*<td[^>]*>([\d.]+)</td>'
    ) AS found
    FROM nav_pages
), listed AS (
    SELECT seq, code, start_date, end_date, (generate_subscripts(found, 1) - 1)::INTEGER AS pos,
        regexp_extract_all(unnest(found), '>([\d.-]+)</td>', 1) AS cell
    FROM pattern
)
SELECT seq, pos, code, start_date, start_date = end_date AS daily,
    code || CASE WHEN code LIKE '%.%' THEN '' WHEN regexp_matches(code, '^(15|16|0|3)') THEN '.SZ'
        ELSE '.SH' END AS symbol,
    CASE WHEN cell[1] NOT LIKE '0000%' THEN TRY_CAST(cell[1] AS DATE) END AS date,
    nullif(TRY_CAST(cell[2] AS DOUBLE), 'inf'::DOUBLE) AS nav,
    nullif(TRY_CAST(cell[3] AS DOUBLE), 'inf'::DOUBLE) AS acc_nav
FROM listed

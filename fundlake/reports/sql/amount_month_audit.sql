-- What the turnover repair does to each month.
-- uses: first_amounts, amount_backfill
WITH dated AS (
    SELECT date, false AS is_bar, NULL AS still_zero, NULL AS repaired FROM first_amounts
    UNION ALL SELECT date, true, amount = 0, repaired FROM amount_backfill
)
SELECT strftime(date, '%Y-%m') AS month, date_trunc('month', date)::DATE AS month_start,
    last_day(date) + 1 AS next_month,
    count(*) FILTER (NOT is_bar) AS feed_rows, count(*) FILTER (is_bar) AS stored_rows,
    count(*) FILTER (still_zero OR repaired) AS zero_before, count(*) FILTER (repaired) AS repairable,
    count(*) FILTER (still_zero) AS zero_after
FROM dated
GROUP BY ALL

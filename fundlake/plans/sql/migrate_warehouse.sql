-- The first pass adds every stored row, and the final one makes the changes of the replay.
-- uses: snapshot_bars, snapshot_navs, compare_warehouses
SELECT is_final, table_name, strftime(date, '%Y-%m') AS month, count(*) FILTER (change = 'added') AS added,
    count(*) FILTER (change = 'changed') AS changed, count(*) FILTER (change = 'removed') AS removed
FROM (
    SELECT false AS is_final, 'etf_daily' AS table_name, date, 'added' AS change FROM snapshot_bars
    UNION ALL SELECT false, 'etf_nav', date, 'added' FROM snapshot_navs
    UNION ALL SELECT true, table_name, date, change FROM compare_warehouses
)
GROUP BY ALL

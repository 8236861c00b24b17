-- Check sums per month of the tables that were exported.
-- uses: snapshot_bars, snapshot_navs, stored_premiums, refresh_metadata
SELECT table_name, coalesce(strftime(date, '%Y-%m'), 'all') AS month, count(*) AS record_count,
    count(DISTINCT symbol) AS symbols, sum(len(cells) - list_count(cells))::BIGINT AS null_cells, sum(value) AS value_sum
FROM (
    SELECT 'etf_daily' AS table_name, symbol, date, close AS value,
        [amount, preclose, pct_chg, limit_up, limit_down]::VARCHAR[] AS cells FROM snapshot_bars
    UNION ALL SELECT 'etf_nav', symbol, date, nav, [acc_nav::VARCHAR] FROM snapshot_navs
    UNION ALL SELECT 'etf_premium', symbol, date, abs(premium_rate), [symbol] FROM stored_premiums
    UNION ALL SELECT 'etf_metadata', symbol, NULL, NULL,
        [name, etf_type, tracking_index, list_date::VARCHAR, delist_date::VARCHAR] FROM refresh_metadata
)
GROUP BY ALL

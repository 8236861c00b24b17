-- What the backfill writes to each table, and the table afterwards.
-- uses: history_etf_bars, history_index_bars, history_adjust_factors, history_nav, refresh_metadata
WITH bars AS (
    SELECT *, false AS written FROM stored_bars ANTI JOIN history_etf_bars USING (date, symbol)
    UNION ALL SELECT *, true FROM history_etf_bars
), navs AS (
    SELECT *, false AS written FROM stored_nav ANTI JOIN history_nav USING (date, symbol)
    UNION ALL SELECT *, true FROM history_nav
), all_rows AS (
    SELECT 'etf_daily' AS table_name, date, symbol, written FROM bars
    UNION ALL SELECT 'index_daily', date, symbol, true FROM history_index_bars
    UNION ALL SELECT 'adjust_factor', date, symbol, true FROM history_adjust_factors
    UNION ALL SELECT 'etf_nav', date, symbol, written FROM navs
    UNION ALL SELECT 'etf_metadata', NULL, symbol, true FROM refresh_metadata
    UNION ALL SELECT 'etf_premium', date, symbol, true FROM bars JOIN navs USING (date, symbol)
    WHERE nav > 0 AND abs(round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4) <= 50
)
SELECT table_name, count(*) FILTER (written) AS record_count, count(symbol) AS table_rows,
    count(DISTINCT symbol) AS symbols, min(date) AS first_date, max(date) AS last_date
FROM (SELECT unnest(['etf_daily', 'index_daily', 'adjust_factor', 'etf_nav', 'etf_premium',
    'etf_metadata']) AS table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name

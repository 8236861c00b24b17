-- The files of an export.
-- uses: stored_premiums, refresh_metadata
SELECT table_name, translate(symbol, '.:', '__') AS file_key, count(*) AS record_count,
    min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'etf_daily' AS table_name, symbol, date FROM stored_bars
    UNION ALL SELECT 'etf_nav', symbol, date FROM stored_nav
    UNION ALL SELECT 'etf_premium', symbol, date FROM stored_premiums
    UNION ALL SELECT 'etf_metadata', 'etf_metadata', NULL FROM refresh_metadata
)
GROUP BY ALL

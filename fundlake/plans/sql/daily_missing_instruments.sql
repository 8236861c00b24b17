-- From the grid of days, tables and instruments, those for which nothing was accepted.
-- uses: quote_bars, nav_rows, accepted_navs, trading_days, daily_etf_bars, daily_adjust_factors, daily_index_bars
WITH answers AS (
    SELECT *, string_split(code, '.')[-1] AS raw_code, code LIKE '%.%' AS dotted,
        raw_code || if(regexp_matches(raw_code, if(dotted, '^399', '^(15|16|0|3)')), '.SZ', '.SH') AS symbol,
        CASE WHEN is_nav THEN if(dotted, [], ['etf_nav']) WHEN dotted THEN ['index_daily']
            ELSE ['etf_daily', 'adjust_factor'] END AS feeds
    FROM (
        SELECT false AS is_nav, code, fq_type, start_date, end_date, seq IN (SELECT seq FROM quote_bars) AS has_data
        FROM kline_payloads
        UNION ALL SELECT true, code, '', start_date, end_date, seq IN (SELECT seq FROM nav_rows) FROM nav_pages
    )
), daily AS (
    SELECT start_date AS date, * FROM answers WHERE start_date = end_date
), expected AS (
    SELECT unnest(['etf_daily', 'adjust_factor', 'etf_nav']) AS table_name, symbol FROM stored_bars
    WHERE regexp_full_match(symbol, if(regexp_matches(symbol, '^(15|16|0|3)'), '\d{6}\.SZ', '\d{6}\.SH'))
    UNION SELECT 'index_daily', symbol FROM answers WHERE dotted AND NOT is_nav AND regexp_full_match(raw_code, '\d{6}')
), served(table_name, symbol, date) AS (
    SELECT 'etf_daily', symbol, date FROM stored_bars
    UNION SELECT 'etf_daily', symbol, date FROM daily_etf_bars
    UNION SELECT 'adjust_factor', symbol, date FROM daily_adjust_factors
    UNION SELECT 'index_daily', symbol, date FROM daily_index_bars
    UNION SELECT 'etf_nav', symbol, start_date FROM accepted_navs WHERE daily
), grid AS (
    SELECT date, table_name, symbol FROM trading_days, expected
    WHERE date BETWEEN (SELECT min(date) FROM daily) AND (SELECT max(date) FROM daily)
)
SELECT date, table_name, symbol, count(has_data) AS attempts,
    CASE WHEN attempts = 0 THEN 'no_answer' WHEN bool_or(has_data) THEN 'rejected' ELSE 'no_data' END AS reason
FROM (SELECT * FROM grid ANTI JOIN served USING (date, table_name, symbol))
LEFT JOIN (SELECT date, unnest(feeds) AS table_name, symbol, has_data FROM daily WHERE fq_type = '')
    USING (date, table_name, symbol)
GROUP BY date, table_name, symbol

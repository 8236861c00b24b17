-- Totals per month of the six tables, before and after every one of them is written.
-- uses: snapshot_bars, snapshot_navs, replay_staged_batches, history_nav, load_tabular_index, load_tabular_factors
-- uses: refresh_metadata
WITH navs AS (
    SELECT * FROM snapshot_navs ANTI JOIN history_nav USING (date, symbol) UNION ALL SELECT * FROM history_nav
), rates AS (
    SELECT date, symbol, abs(round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4) AS rate
    FROM replay_staged_batches JOIN navs USING (date, symbol)
    WHERE nav > 0 AND rate <= 50
)
SELECT stage, table_name, coalesce(strftime(date, '%Y-%m'), 'all') AS month, count(*) AS record_count,
    count(DISTINCT symbol) AS symbols, sum(value) AS value_sum
FROM (
    SELECT 'before' AS stage, 'etf_daily' AS table_name, date, symbol, close AS value FROM snapshot_bars
    UNION ALL SELECT 'before', 'etf_nav', date, symbol, nav FROM snapshot_navs
    UNION ALL SELECT 'after', 'etf_daily', date, symbol, close FROM replay_staged_batches
    UNION ALL SELECT 'after', 'etf_nav', date, symbol, nav FROM navs
    UNION ALL SELECT 'after', 'index_daily', date, symbol, close FROM load_tabular_index
    UNION ALL SELECT 'after', 'adjust_factor', date, symbol, back_adjust FROM load_tabular_factors
    UNION ALL SELECT 'after', 'etf_premium', date, symbol, rate FROM rates
    UNION ALL SELECT 'after', 'etf_metadata', NULL, symbol, NULL FROM refresh_metadata
)
GROUP BY ALL

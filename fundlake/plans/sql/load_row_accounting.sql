-- What becomes of the rows delivered to each bulk load.
-- uses: quality_summary_by_day, factor_rows, quote_bars, fund_history, nav_rows, backfill_funds
-- uses: load_tabular_etf, load_tabular_index, load_tabular_factors, history_etf_bars, history_index_bars, history_nav
WITH pending AS (
    SELECT job, code FROM backfill_funds WHERE NOT finished
), parts(job, delivered, lost, warned_1, warned_2) AS (
    SELECT 'load_tabular_' || kind, input_count, input_count - pass_count, w1, w2 FROM quality_summary_by_day
    UNION ALL
    SELECT 'load_tabular_factors', 1, (date IS NULL OR regexp_full_match(code, '\d{6}') IS NOT TRUE)::INT, 0, 0
    FROM factor_rows
    UNION ALL
    SELECT 'history_etf_bars', 1, (date >= DATE '2016-01-01' IS NOT TRUE)::INT, 0, 0
    FROM quote_bars JOIN pending USING (code) WHERE job = 'etf_daily' AND NOT daily AND fq_type = ''
    UNION ALL
    SELECT 'history_etf_bars', 0, (rule IS NOT NULL)::INT, 0, (rule IS NULL AND volume = 0)::INT
    FROM fund_history JOIN pending USING (code) WHERE job = 'etf_daily'
    UNION ALL
    SELECT 'history_index_bars', 1,
        ((date >= DATE '2016-01-01' AND sound_prices AND coalesce(volume, 0) >= 0) IS NOT TRUE)::INT AS bad,
        0, (bad = 0 AND volume = 0)::INT
    FROM quote_bars WHERE is_index AND NOT daily AND fq_type = ''
    UNION ALL
    SELECT 'history_nav', 1, ((date >= DATE '2016-01-01' AND nav > 0) IS NOT TRUE)::INT, 0, 0
    FROM nav_rows JOIN pending USING (code) WHERE job = 'etf_nav' AND NOT daily
), loads(job, kept) AS (
    SELECT 'load_tabular_etf', count(*) FROM load_tabular_etf
    UNION ALL SELECT 'load_tabular_index', count(*) FROM load_tabular_index
    UNION ALL SELECT 'load_tabular_factors', count(*) FROM load_tabular_factors
    UNION ALL SELECT 'history_etf_bars', count(*) FROM history_etf_bars
    UNION ALL SELECT 'history_index_bars', count(*) FROM history_index_bars
    UNION ALL SELECT 'history_nav', count(*) FROM history_nav
)
SELECT job, coalesce(sum(delivered), 0)::BIGINT AS input_count, kept, coalesce(sum(lost), 0)::BIGINT AS dropped,
    input_count - kept - dropped AS superseded,
    coalesce(sum(warned_1), 0)::BIGINT AS w1, coalesce(sum(warned_2), 0)::BIGINT AS w2
FROM loads LEFT JOIN parts USING (job)
GROUP BY job, kept

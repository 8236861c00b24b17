-- Rows written and dropped by the three tabular loads.
-- uses: screened_tabular_rows, factor_rows, load_tabular_etf, load_tabular_index, load_tabular_factors
SELECT if(kind = 'etf', 'etf_daily', 'index_daily') AS table_name,
    count(seq) FILTER (coalesce(rule, 'V1') = 'V1') > 0 AS success,
    if(kind = 'etf', (SELECT count(*) FROM load_tabular_etf),
        (SELECT count(*) FROM load_tabular_index)) AS record_count,
    count(rule) AS drop_count
FROM (SELECT unnest(['etf', 'index']) AS kind) LEFT JOIN screened_tabular_rows USING (kind)
GROUP BY kind
UNION ALL
SELECT 'adjust_factor', true, (SELECT count(*) FROM load_tabular_factors),
    count(*) FILTER (date IS NULL OR regexp_full_match(code, '\d{6}') IS NOT TRUE)
FROM factor_rows

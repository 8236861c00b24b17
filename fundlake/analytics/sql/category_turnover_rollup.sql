-- Volume and turnover by category and month, with subtotals.
-- uses: snapshot_bars, flatten_classification
WITH classified AS (
    SELECT symbol, volume, amount, coalesce(etf_type, '未分类') AS category, strftime(date, '%Y-%m') AS period
    FROM snapshot_bars LEFT JOIN flatten_classification USING (symbol)
)
SELECT ['type_month', 'type', 'month', 'total'][grouping(category, period) + 1] AS level,
    coalesce(category, 'all') AS etf_type, coalesce(period, 'all') AS month, count(DISTINCT symbol) AS funds,
    count(*) AS bars,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, coalesce(sum(amount) FILTER (amount > 0), 0) AS amount,
    count(*) FILTER (amount > 0) AS bars_with_amount
FROM classified
GROUP BY CUBE (category, period)
HAVING bars > 0

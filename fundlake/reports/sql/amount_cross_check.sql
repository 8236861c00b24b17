-- The ratios of the two vendors' amounts per fund.
-- uses: first_amounts, tabular_rows
WITH tabular AS (
    SELECT * FROM tabular_rows
    WHERE kind = 'etf' QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq DESC) = 1
), ratios AS (
    SELECT code, feed.amount / tabular.amount AS ratio
    FROM first_amounts AS feed JOIN tabular USING (code, date)
    WHERE feed.amount > 0 AND tabular.amount > 0
)
SELECT code, count(*) AS pairs, count(*) FILTER (abs(ratio - 1) > 0.001) AS off_pairs,
    min(ratio) AS min_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM ratios
GROUP BY code

-- The closes on which the two price vendors disagree.
-- uses: quote_bars, tabular_rows
WITH kline AS (
    SELECT code, date, last(close ORDER BY seq, pos) AS kline_close FROM quote_bars
    WHERE is_fund AND fq_type = '' AND date IS NOT NULL AND close > 0
    GROUP BY ALL
), tabular AS (
    SELECT code, date, arg_max(close, seq) AS tabular_close FROM tabular_rows
    WHERE kind = 'etf' AND date IS NOT NULL AND close > 0
    GROUP BY ALL
), spans AS (
    SELECT code, greatest(a.earliest, b.earliest) AS earliest, least(a.latest, b.latest) AS latest
    FROM (SELECT code, min(date) AS earliest, max(date) AS latest FROM kline GROUP BY code) AS a
    JOIN (SELECT code, min(date) AS earliest, max(date) AS latest FROM tabular GROUP BY code) AS b USING (code)
)
SELECT code, date, kline_close, tabular_close,
    CASE WHEN tabular_close IS NULL THEN 'only_kline' WHEN kline_close IS NULL THEN 'only_tabular'
        ELSE 'differs' END AS status
FROM (SELECT * FROM kline FULL JOIN tabular USING (code, date)) JOIN spans USING (code)
WHERE date BETWEEN earliest AND latest AND coalesce(abs(kline_close - tabular_close) > 0.0005, true)

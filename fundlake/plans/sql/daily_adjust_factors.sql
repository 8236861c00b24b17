-- The adjustment factors that the daily job adds.
-- uses: quote_bars, trading_days
WITH closes AS (
    SELECT symbol, start_date AS date, fq_type, close FROM quote_bars
    WHERE daily AND is_fund AND pos = 0 AND own_bars IS DISTINCT FROM 0
        AND symbol IN (SELECT symbol FROM stored_bars) AND start_date IN (SELECT date FROM trading_days)
    QUALIFY row_number() OVER (PARTITION BY code, start_date, fq_type ORDER BY seq) = 1
)
SELECT date, symbol,
    coalesce(round_even(qfq.close / raw.close * 1e6, 0) / 1e6 + 0e0, 1) AS fore_adjust,
    coalesce(round_even(hfq.close / raw.close * 1e6, 0) / 1e6 + 0e0, 1) AS back_adjust
FROM (SELECT * FROM closes WHERE fq_type = '' AND close <> 0) AS raw
LEFT JOIN (SELECT * FROM closes WHERE fq_type = 'qfq') AS qfq USING (date, symbol)
LEFT JOIN (SELECT * FROM closes WHERE fq_type = 'hfq') AS hfq USING (date, symbol)

-- The adjustment factors that the backfill writes.
-- uses: quote_bars, backfill_funds
WITH closes AS (
    SELECT date, symbol, fq_type, close FROM quote_bars
    WHERE NOT daily AND date >= DATE '2016-01-01'
        AND code IN (SELECT code FROM backfill_funds WHERE job = 'adjust_factor' AND NOT finished)
    QUALIFY row_number() OVER (PARTITION BY code, fq_type, date ORDER BY seq DESC, pos DESC) = 1
)
SELECT date, symbol, round_even(qfq.close / raw.close * 1e6, 0) / 1e6 + 0e0 AS fore_adjust,
    round_even(hfq.close / raw.close * 1e6, 0) / 1e6 + 0e0 AS back_adjust
FROM closes AS raw JOIN closes AS qfq USING (date, symbol) JOIN closes AS hfq USING (date, symbol)
WHERE raw.fq_type = '' AND qfq.fq_type = 'qfq' AND hfq.fq_type = 'hfq'
    AND raw.close <> 0 AND qfq.close IS NOT NULL AND hfq.close IS NOT NULL

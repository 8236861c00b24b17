-- The lasting steps in the backward adjustment factor.
-- uses: quote_bars
WITH closes AS (
    SELECT code, fq_type, date, last(close ORDER BY seq, pos) AS close FROM quote_bars
    WHERE is_fund AND NOT daily AND own_bars > 0 AND date >= DATE '2016-01-01' AND close > 0
    GROUP BY ALL
), factors AS (
    SELECT code, date, round_even(hfq.close / raw.close * 1e6, 0) / 1e6 AS factor
    FROM closes AS raw JOIN closes AS hfq USING (code, date)
    WHERE raw.fq_type = '' AND hfq.fq_type = 'hfq' AND factor <> 0
), steps AS (
    SELECT *, factor / lag(factor) OVER (PARTITION BY code ORDER BY date) AS step, abs(step - 1) > 0.005 AS jumps
    FROM factors
)
SELECT code, date, step, CASE WHEN step >= 1.25 THEN 'split' WHEN step < 1 THEN 'reverse_split'
    ELSE 'distribution' END AS action
FROM steps
WINDOW around AS (PARTITION BY code ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
QUALIFY jumps AND count(*) FILTER (jumps) OVER around = 1

-- The ratio of derived to delivered backward factors per fund.
-- uses: quote_bars, ex_dates
WITH closes AS (
    SELECT symbol, date, fq_type, last(close ORDER BY seq, pos) AS close FROM quote_bars
    WHERE is_fund AND NOT daily AND date >= DATE '2016-01-01'
    GROUP BY ALL
), derived AS (
    SELECT symbol, date, round_even(hfq.close / raw.close * 1e6, 0) / 1e6 AS derived
    FROM closes AS raw JOIN closes AS qfq USING (symbol, date) JOIN closes AS hfq USING (symbol, date)
    WHERE raw.fq_type = '' AND qfq.fq_type = 'qfq' AND hfq.fq_type = 'hfq'
        AND raw.close <> 0 AND qfq.close IS NOT NULL AND derived > 0
), ratios AS (
    SELECT symbol, date, derived / coalesce(factor, 1) AS ratio, median(ratio) OVER (PARTITION BY symbol) AS usual
    FROM derived ASOF LEFT JOIN ex_dates USING (symbol, date)
)
SELECT symbol, count(*) AS dates, median(ratio) AS median_ratio,
    count(*) FILTER (abs(ratio / usual - 1) > 0.005) AS off_dates,
    min(date) FILTER (abs(ratio / usual - 1) > 0.005) AS first_off_date
FROM ratios
GROUP BY symbol

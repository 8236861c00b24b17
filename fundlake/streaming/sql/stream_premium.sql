-- The premium table once both feeds have been streamed.
-- uses: quote_bars, accepted_navs
WITH closes AS (
    SELECT start_date AS date, symbol, round_even(arg_max(close, seq) * 1e4, 0) / 1e4 AS close FROM quote_bars
    WHERE daily AND is_fund AND fq_type = '' AND pos = 0 AND sound_prices
    GROUP BY start_date, symbol
), navs AS (
    SELECT date, symbol, last(nav ORDER BY seq, pos) AS nav FROM accepted_navs WHERE daily GROUP BY ALL
)
SELECT date, symbol, close, nav, round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS premium_rate
FROM closes JOIN navs USING (date, symbol)
WHERE nav > 0 AND abs(premium_rate) <= 50

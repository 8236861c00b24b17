-- Each fund's last delivered history bars, linked to the bar before, with the first rule that each breaks.
-- uses: quote_bars
WITH last_deliveries AS (
    SELECT * FROM quote_bars
    WHERE is_fund AND NOT daily AND fq_type = '' AND date >= DATE '2016-01-01'
    QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq DESC, pos DESC) = 1
)
SELECT *, left(code, 2) IN ('15', '58') AS wide, lag(date) OVER series AS date_before,
    lag(close) OVER series AS preclose, round_even((close / preclose - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS pct_chg,
    CASE
        WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'C1'
        WHEN high < low THEN 'C2'
        WHEN volume < 0 THEN 'C3'
        WHEN preclose = 0 OR abs(pct_chg) > if(wide, 20.5, 10.5) THEN 'C5'
        WHEN NOT sound_prices THEN 'C7'
    END AS rule
FROM last_deliveries
WINDOW series AS (PARTITION BY code ORDER BY date)

-- The all-text bar feed with price limits and the first rule that each row breaks.
-- uses: tabular_rows
SELECT *, left(symbol, 2) IN ('15', '58') AS wide, round_even(preclose * 1e4, 0) / 1e4 AS base,
    round_even(base * CASE WHEN wide THEN 1.2e0 WHEN is_st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS limit_up,
    round_even(base * CASE WHEN wide THEN 0.8e0 WHEN is_st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS limit_down,
    CASE
        WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'C1'
        WHEN high < low THEN 'C2'
        WHEN volume < 0 OR amount < 0 THEN 'C3'
        WHEN symbol IS NULL OR NOT regexp_full_match(code, '\d{6}') THEN 'C4'
        WHEN kind = 'etf' AND abs(pct_chg) > if(wide, 20.5, 10.5) THEN 'C5'
        WHEN kind = 'etf' AND preclose > 0 AND abs(pct_chg - (close - preclose) / preclose * 100) > 1 THEN 'C6'
        WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'C7'
        WHEN date IS NULL THEN 'D1'
        WHEN kind = 'etf' AND round_even(close * 1e4,
            0) / 1e4 NOT BETWEEN limit_down - 0.01 AND limit_up + 0.01 THEN 'V1'
    END AS rule
FROM tabular_rows

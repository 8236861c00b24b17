-- The moves beyond the limit, before and after adjustment.
-- uses: fund_history, factor_rows
WITH factors AS (
    SELECT * FROM factor_rows WHERE date IS NOT NULL AND back_adjust > 0
    QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq DESC) = 1
), moves AS (
    SELECT *,
        coalesce((SELECT arg_max(back_adjust, f.date) FROM factors AS f WHERE f.code = bar.code AND f.date <= bar.date),
            1) AS now,
        coalesce((SELECT arg_max(back_adjust, f.date) FROM factors AS f
            WHERE f.code = bar.code AND f.date <= date_before), 1) AS before
    FROM fund_history AS bar
    WHERE close > 0 AND preclose > 0 AND abs(pct_chg) > if(wide, 20.5, 10.5)
)
SELECT code, date, pct_chg,
    round_even((close * now / (preclose * before) - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS adjusted_pct,
    abs(adjusted_pct) <= if(wide, 20.5, 10.5) AS explained
FROM moves

-- The bars that follow a staged one and need a new previous close.
-- uses: winning_staged_bars, replay_staged_batches
WITH linked AS (
    SELECT date, symbol, bar.close, bar.is_st, bar.preclose AS old_preclose, left(symbol, 2) IN ('15', '58') AS wide,
        lag(staged.close) OVER (PARTITION BY symbol ORDER BY date) AS preclose
    FROM replay_staged_batches AS bar LEFT JOIN winning_staged_bars AS staged USING (date, symbol)
)
SELECT date, symbol, close, old_preclose, preclose,
    round_even((close / preclose - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS pct_chg,
    round_even(preclose * CASE WHEN wide THEN 1.2e0 WHEN is_st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS limit_up,
    round_even(preclose * CASE WHEN wide THEN 0.8e0 WHEN is_st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS limit_down
FROM linked
WHERE preclose IS NOT NULL AND preclose IS DISTINCT FROM old_preclose

-- Every fund's history bars that pass the backfill's rules, in their stored form.
-- uses: fund_history
SELECT date, symbol, round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high,
    round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close, coalesce(volume, 0) AS volume,
    0e0 AS amount, base AS preclose, pct_chg, false AS is_st,
    round_even(base * if(wide, 1.2e0, 1.1e0) * 1e3, 0) / 1e3 AS limit_up,
    round_even(base * if(wide, 0.8e0, 0.9e0) * 1e3, 0) / 1e3 AS limit_down
FROM (SELECT *, round_even(preclose * 1e4, 0) / 1e4 AS base FROM fund_history)
WHERE rule IS NULL

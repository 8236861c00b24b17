-- The stored bars, with null for NaN and infinity.
SELECT * REPLACE (
    CASE WHEN isfinite(amount) THEN amount END AS amount,
    CASE WHEN isfinite(preclose) THEN preclose END AS preclose,
    CASE WHEN isfinite(pct_chg) THEN pct_chg END AS pct_chg,
    CASE WHEN isfinite(limit_up) THEN limit_up END AS limit_up,
    CASE WHEN isfinite(limit_down) THEN limit_down END AS limit_down
)
FROM stored_bars

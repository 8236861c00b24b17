-- The stored NAVs, with null for NaN and infinity.
SELECT * REPLACE (CASE WHEN isfinite(acc_nav) THEN acc_nav END AS acc_nav)
FROM stored_nav

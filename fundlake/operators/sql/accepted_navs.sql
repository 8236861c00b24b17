-- The NAV rows that pass the rules, rounded.
-- uses: nav_rows
SELECT * REPLACE (round_even(nav * 1e6, 0) / 1e6 AS nav, round_even(acc_nav * 1e6, 0) / 1e6 AS acc_nav)
FROM nav_rows
WHERE regexp_full_match(code, '\d{6}') AND date IS NOT NULL AND nav > 0

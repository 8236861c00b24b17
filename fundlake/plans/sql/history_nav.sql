-- The NAVs that the backfill writes.
-- uses: accepted_navs, backfill_funds
SELECT date, symbol, nav, acc_nav
FROM accepted_navs
WHERE NOT daily AND date >= DATE '2016-01-01' AND code IN (SELECT code FROM backfill_funds
    WHERE job = 'etf_nav' AND NOT finished)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC, pos DESC) = 1

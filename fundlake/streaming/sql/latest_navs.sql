-- The last accepted delivery of each NAV, from daily and history pages alike.
-- uses: accepted_navs
SELECT date, symbol, nav, acc_nav
FROM accepted_navs
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC, pos DESC) = 1

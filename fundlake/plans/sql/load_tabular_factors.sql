-- The factor table after loading the vendor's own factors.
-- uses: factor_rows
WITH named AS (
    SELECT * REPLACE (given || CASE WHEN given LIKE '%.%' THEN '' WHEN regexp_matches(given, '^(15|16|0|3)') THEN '.SZ'
        ELSE '.SH' END AS symbol)
    FROM (SELECT *, trim(symbol, E' \t\r\n') AS given FROM factor_rows)
    WHERE date IS NOT NULL AND regexp_full_match(code, '\d{6}')
)
SELECT date, symbol, round_even(fore_adjust * 1e6, 0) / 1e6 AS fore_adjust,
    round_even(back_adjust * 1e6, 0) / 1e6 AS back_adjust
FROM named
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1

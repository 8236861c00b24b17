-- The bar table after loading the all-text feed.
-- uses: screened_tabular_rows
WITH named AS (
    SELECT * REPLACE (given || CASE WHEN given LIKE '%.%' THEN '' WHEN regexp_matches(given, '^(15|16|0|3)') THEN '.SZ'
        ELSE '.SH' END AS symbol)
    FROM (SELECT *, trim(symbol, E' \t\r\n') AS given FROM screened_tabular_rows)
    WHERE kind = 'etf' AND rule IS NULL
)
SELECT date, symbol, round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high,
    round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close, coalesce(volume, 0) AS volume,
    amount, base AS preclose, round_even(pct_chg * 1e4, 0) / 1e4 + 0e0 AS pct_chg, is_st, limit_up, limit_down
FROM named
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1

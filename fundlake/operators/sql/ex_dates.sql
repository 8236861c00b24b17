-- The last usable backward factor of each fund symbol and ex-date.
-- uses: factor_rows
SELECT symbol || CASE
        WHEN symbol LIKE '%.%' THEN '' WHEN regexp_matches(symbol, '^(15|16|0|3)') THEN '.SZ' ELSE '.SH'
    END AS symbol,
    date, arg_max(back_adjust, seq) AS factor
FROM factor_rows
WHERE date IS NOT NULL AND back_adjust > 0
GROUP BY 1, 2

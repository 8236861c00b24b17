-- The amounts that are staged for the turnover repair.
-- uses: first_amounts
SELECT date, code || if(regexp_matches(code, '^(15|16|0|3)'), '.SZ', '.SH') AS symbol, amount
FROM first_amounts
WHERE code IN (SELECT split_part(stored.symbol, '.', 1) FROM stored_bars AS stored)
    AND code NOT IN (SELECT trim(item, E' \t\r\n') FROM progress_ledger WHERE job = 'amount_fetch')

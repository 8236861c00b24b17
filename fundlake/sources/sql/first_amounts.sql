-- The first delivered amount of each code and date.
-- uses: amount_rows
SELECT code, date, amount
FROM amount_rows
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY seq, pos) = 1

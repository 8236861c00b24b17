-- The patched bars once all turnover pages have been streamed.
-- uses: amount_rows
SELECT bar.date, symbol, feed.amount, seq AS source_seq
FROM stored_bars AS bar JOIN amount_rows AS feed ON feed.code = split_part(symbol, '.', 1) AND feed.date = bar.date
WHERE bar.amount = 0 AND feed.amount > 0
QUALIFY row_number() OVER (PARTITION BY symbol, bar.date ORDER BY seq, pos) = 1

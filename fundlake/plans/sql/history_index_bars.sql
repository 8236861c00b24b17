-- The index bars that the backfill writes.
-- uses: quote_bars
SELECT date, symbol, round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high,
    round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close, volume, 0e0 AS amount
FROM quote_bars
WHERE is_index AND NOT daily AND fq_type = '' AND date >= DATE '2016-01-01' AND sound_prices AND coalesce(volume,
    0) >= 0
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC, pos DESC) = 1

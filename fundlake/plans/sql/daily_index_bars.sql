-- The index bars that the daily job adds.
-- uses: quote_bars, trading_days
SELECT start_date AS date, symbol, round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high,
    round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close, volume, 0e0 AS amount
FROM (
    SELECT * FROM quote_bars
    WHERE daily AND is_index AND fq_type = '' AND pos = 0 AND start_date IN (SELECT date FROM trading_days)
    QUALIFY row_number() OVER (PARTITION BY symbol, start_date ORDER BY seq) = 1
)
WHERE sound_prices AND coalesce(volume, 0) >= 0

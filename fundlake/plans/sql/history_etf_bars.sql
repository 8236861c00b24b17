-- The fund bars that the backfill writes.
-- uses: accepted_history_bars, backfill_funds
SELECT * FROM accepted_history_bars
WHERE left(symbol, 6) IN (SELECT code FROM backfill_funds WHERE job = 'etf_daily' AND NOT finished)

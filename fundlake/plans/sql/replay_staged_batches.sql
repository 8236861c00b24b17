-- The bar table after the staged batches are replayed.
-- uses: snapshot_bars, winning_staged_bars
SELECT * FROM snapshot_bars ANTI JOIN winning_staged_bars USING (date, symbol)
UNION ALL
SELECT * FROM winning_staged_bars

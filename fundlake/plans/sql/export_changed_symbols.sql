-- The symbols whose rows the staged bars change.
-- uses: snapshot_bars, winning_staged_bars, replay_staged_batches
SELECT symbol, count(*) - count(stored.date) AS inserted, count(stored.date) AS updated,
    any_value(record_count) AS record_count
FROM (SELECT * FROM winning_staged_bars EXCEPT SELECT * FROM snapshot_bars)
LEFT JOIN snapshot_bars AS stored USING (date, symbol)
JOIN (SELECT symbol, count(*) AS record_count FROM replay_staged_batches GROUP BY symbol) USING (symbol)
GROUP BY symbol

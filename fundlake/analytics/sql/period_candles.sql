-- Weekly and monthly candles.
-- uses: snapshot_bars
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, arg_min(open, date) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, date) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume,
    CASE WHEN count(*) = count(*) FILTER (amount <> 0 OR amount = 0 AND volume <= 0) THEN sum(amount) END AS amount,
    count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM snapshot_bars)
GROUP BY ALL

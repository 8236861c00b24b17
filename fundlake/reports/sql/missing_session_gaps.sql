-- The runs of sessions that each fund misses, found by listing every missed session.
-- uses: trading_days
WITH sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS place FROM trading_days
    WHERE date IN (SELECT date FROM stored_bars)
), expected AS (
    SELECT symbol, date, place
    FROM (SELECT symbol, min(date) AS earliest, max(date) AS latest FROM stored_bars GROUP BY symbol)
    JOIN sessions ON date BETWEEN earliest AND latest
), missed AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM expected ANTI JOIN stored_bars USING (date, symbol)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions
FROM missed
GROUP BY symbol, run

-- The listed funds' history bars by month and code range, with at most four ranges of whole batches of five funds.
-- uses: accepted_history_bars, backfill_funds
WITH placed AS (
    SELECT code, (row_number() OVER (ORDER BY code) - 1) // (5 * ((count(*) OVER () + 19) // 20)) AS part
    FROM backfill_funds WHERE job = 'etf_daily'
), ranges AS (
    SELECT code, if(part = 0, '0', min(code) OVER (PARTITION BY part)) AS codes FROM placed
)
SELECT strftime(date, '%Y-%m') AS month, codes, count(*) AS record_count, count(DISTINCT symbol) AS symbols,
    count(*) FILTER (amount = 0) AS zero_amounts
FROM accepted_history_bars JOIN ranges ON code = left(symbol, 6)
GROUP BY ALL

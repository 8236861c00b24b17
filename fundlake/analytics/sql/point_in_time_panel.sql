-- For every trading day, the best of all the values that were known by then.
-- uses: quote_bars, nav_rows, trading_days
WITH fetches AS (
    SELECT 'close' AS side, seq, make_timestamp(epoch_us(fetched_at))::DATE AS fetched FROM kline_payloads
    UNION ALL SELECT 'nav', seq, make_timestamp(epoch_us(fetched_at))::DATE FROM nav_pages
), delivered AS (
    SELECT 'close' AS side, seq, pos, symbol, date, close AS value FROM quote_bars WHERE is_fund AND fq_type = ''
    UNION ALL SELECT 'nav', seq, pos, symbol, date, nav FROM nav_rows WHERE regexp_full_match(code, '\d{6}')
), days AS (
    SELECT date AS day FROM trading_days
    WHERE date BETWEEN (SELECT min(fetched) FROM fetches) AND (SELECT max(fetched) FROM fetches)
), best AS (
    SELECT day, symbol, side, date, value
    FROM delivered JOIN fetches USING (side, seq) JOIN days ON date <= day AND fetched <= day
    WHERE value > 0
    QUALIFY row_number() OVER (PARTITION BY day, symbol, side ORDER BY date DESC, seq DESC, pos DESC) = 1
)
SELECT day AS date, symbol,
    max(best.date) FILTER (side = 'close') AS close_date, max(value) FILTER (side = 'close') AS close,
    max(best.date) FILTER (side = 'nav') AS nav_date, max(value) FILTER (side = 'nav') AS nav
FROM best
GROUP BY day, symbol

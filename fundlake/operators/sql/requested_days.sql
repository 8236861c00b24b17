-- The trading days for which quotes were requested.
-- uses: trading_days
SELECT * FROM trading_days WHERE date IN (SELECT start_date FROM kline_payloads WHERE start_date = end_date)

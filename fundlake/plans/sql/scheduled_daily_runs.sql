-- Per calendar day of the requested span, the rows that the daily jobs write.
-- uses: trading_days, daily_etf_bars, daily_index_bars, daily_adjust_factors, daily_nav, daily_premium
WITH span AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS day
    FROM kline_payloads
    WHERE start_date = end_date
), days AS (
    SELECT day, day IN (SELECT date FROM trading_days) AS ran FROM span
)
SELECT day AS date, ran,
    (SELECT count(*) FROM daily_etf_bars WHERE ran AND date = day) AS etf_rows,
    (SELECT count(*) FROM daily_index_bars WHERE ran AND date = day) AS index_rows,
    (SELECT count(*) FROM daily_adjust_factors WHERE ran AND date = day) AS factor_rows,
    (SELECT count(*) FROM daily_nav WHERE ran AND date = day) AS nav_rows,
    (SELECT count(*) FROM daily_premium WHERE ran AND date = day) AS premium_rows
FROM days

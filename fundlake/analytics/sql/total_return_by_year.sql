-- Price and total return per fund and year.
-- uses: adjusted_prices
WITH linked AS (
    SELECT *, lag(close, 1, close) OVER series AS before, lag(hfq_close, 1, hfq_close) OVER series AS hfq_before
    FROM adjusted_prices
    WINDOW series AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, year(date)::INTEGER AS year, (arg_max(close, date) / arg_min(before, date) - 1) * 100 AS price_return,
    (arg_max(hfq_close, date) / arg_min(hfq_before, date) - 1) * 100 AS total_return
FROM linked
GROUP BY ALL

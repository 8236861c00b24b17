-- Adjusted closes for every stored bar.
-- uses: ex_dates
SELECT date, symbol, close, coalesce(factor, 1) / coalesce(newest, 1) AS fore_adjust,
    coalesce(factor, 1) AS back_adjust, close * fore_adjust AS qfq_close, close * back_adjust AS hfq_close
FROM stored_bars ASOF LEFT JOIN ex_dates USING (symbol, date)
LEFT JOIN (SELECT symbol, arg_max(factor, date) AS newest FROM ex_dates GROUP BY symbol) USING (symbol)

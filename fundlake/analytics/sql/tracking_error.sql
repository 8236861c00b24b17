-- Tracking error and beta per fund and year.
-- uses: snapshot_navs, flatten_classification, load_tabular_index
WITH returns AS (
    SELECT fund.symbol, year(fund.date)::INTEGER AS year, index_symbol,
        (acc_nav / lag(acc_nav) OVER series - 1) * 100 AS of_fund,
        (close / lag(close) OVER series - 1) * 100 AS of_index
    FROM snapshot_navs AS fund
    JOIN flatten_classification USING (symbol)
    JOIN load_tabular_index AS tracked ON tracked.symbol = index_symbol AND tracked.date = fund.date
    WHERE acc_nav > 0
    WINDOW series AS (PARTITION BY fund.symbol ORDER BY fund.date)
)
SELECT symbol, year, index_symbol, count(of_fund) AS days,
    stddev_samp(of_fund - of_index) * sqrt(243) AS tracking_error,
    CASE WHEN count(DISTINCT of_index) > 1 THEN regr_slope(of_fund, of_index) END AS beta
FROM returns
GROUP BY ALL
HAVING days >= 20

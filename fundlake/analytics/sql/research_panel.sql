-- Each bar with its latest NAV, its category and its index close.
-- uses: flatten_classification, load_tabular_index
WITH valued AS (
    SELECT bar.date, bar.symbol, close, max(recent.date) AS nav_date, arg_max(recent.nav, recent.date) AS nav
    FROM stored_bars AS bar
    LEFT JOIN stored_nav AS recent ON recent.symbol = bar.symbol AND recent.date BETWEEN bar.date - 10 AND bar.date
    GROUP BY ALL
)
SELECT bar.* EXCLUDE (rate), CASE WHEN abs(rate) <= 50 THEN rate END AS premium_rate,
    coalesce(etf_type, '未分类') AS etf_type, index_symbol, tracked.close AS index_close
FROM (SELECT *, round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS rate FROM valued) AS bar
LEFT JOIN flatten_classification USING (symbol)
LEFT JOIN load_tabular_index AS tracked ON tracked.symbol = index_symbol AND tracked.date = bar.date

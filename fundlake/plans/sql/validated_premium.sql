-- Premiums from the bars and NAVs that pass every rule.
-- uses: load_tabular_etf, latest_navs
SELECT date, symbol, close, nav, round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS premium_rate
FROM load_tabular_etf JOIN latest_navs USING (date, symbol)
WHERE nav > 0 AND abs(premium_rate) <= 50

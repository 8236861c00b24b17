-- The premium of every stored bar that has a stored NAV.
SELECT date, symbol, close, nav, round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS premium_rate
FROM stored_bars JOIN stored_nav USING (date, symbol)
WHERE nav > 0 AND abs(premium_rate) <= 50

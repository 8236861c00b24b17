-- Each day's five highest premiums and five deepest discounts.
-- uses: stored_premiums
SELECT date, if(premium_rate > 0, 'premium', 'discount') AS side,
    row_number() OVER (PARTITION BY date, premium_rate > 0 ORDER BY abs(premium_rate) DESC, symbol)::INTEGER AS place,
    symbol, premium_rate
FROM stored_premiums
WHERE premium_rate <> 0
QUALIFY place <= 5

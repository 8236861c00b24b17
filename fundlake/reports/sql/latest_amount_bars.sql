-- Each code's five latest amounts.
-- uses: first_amounts
SELECT code, row_number() OVER (PARTITION BY code ORDER BY date DESC)::INTEGER AS recency, date, amount
FROM first_amounts
QUALIFY recency <= 5

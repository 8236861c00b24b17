-- The premiums that differ once the staged bars are upserted.
-- uses: replay_staged_batches, stored_premiums
WITH due AS (
    SELECT date, symbol, close, round_even((close / nav - 1) * 100 * 1e4, 0) / 1e4 + 0e0 AS premium_rate
    FROM replay_staged_batches JOIN stored_nav USING (date, symbol)
    WHERE abs(premium_rate) <= 50
)
SELECT date, symbol, due.premium_rate, stored.premium_rate AS old_rate,
    CASE WHEN stored.close IS NULL THEN 'added' WHEN due.close IS NULL THEN 'withdrawn' ELSE 'changed' END AS change
FROM due FULL JOIN stored_premiums AS stored USING (date, symbol)
WHERE due.close IS DISTINCT FROM stored.close

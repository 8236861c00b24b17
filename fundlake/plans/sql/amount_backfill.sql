-- The bar table after the turnover repair.
-- uses: snapshot_bars, first_amounts
SELECT bar.* REPLACE (coalesce(feed.amount, bar.amount) AS amount), feed.amount IS NOT NULL AS repaired
FROM snapshot_bars AS bar
LEFT JOIN first_amounts AS feed
    ON feed.code = split_part(bar.symbol, '.', 1) AND feed.date = bar.date AND bar.amount = 0 AND feed.amount > 0

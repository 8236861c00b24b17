-- The monthly growth of each momentum quintile.
-- uses: adjusted_prices, snapshot_bars
WITH priced AS (
    SELECT date, symbol, hfq_close AS price, volume > 0 AND (bars.close >= limit_up) IS NOT TRUE AS tradable,
        round_even(price / lag(hfq_close, 20) OVER (PARTITION BY symbol ORDER BY date) * 1e6, 0) / 1e6 AS momentum
    FROM snapshot_bars AS bars JOIN adjusted_prices USING (date, symbol)
), periods AS (
    SELECT max(date) AS date, lead(max(date)) OVER (ORDER BY max(date)) AS exit_date
    FROM stored_bars GROUP BY date_trunc('month', date)
), bought AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY date ORDER BY momentum DESC, symbol) - 1)
        // count(*) OVER (PARTITION BY date) + 1 AS fifth
    FROM priced JOIN periods USING (date)
    WHERE tradable AND momentum IS NOT NULL AND exit_date IS NOT NULL
), held AS (
    SELECT bought.date, fifth::INTEGER AS quintile, count(*) AS funds, avg(sold.price / bought.price) AS growth
    FROM bought ASOF JOIN priced AS sold ON sold.symbol = bought.symbol AND bought.exit_date >= sold.date
    GROUP BY ALL
)
SELECT *, product(growth) OVER (PARTITION BY quintile ORDER BY date) AS value FROM held

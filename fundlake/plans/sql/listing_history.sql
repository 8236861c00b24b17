-- The versions of each fund's name and delisting date.
-- uses: fund_listings
WITH snapshots AS (
    SELECT * FROM fund_listings QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY seq DESC) = 1
), changes AS (
    SELECT * FROM snapshots
    WINDOW fund AS (PARTITION BY symbol ORDER BY snapshot_date)
    QUALIFY name IS DISTINCT FROM lag(name) OVER fund OR delist_date IS DISTINCT FROM lag(delist_date) OVER fund
)
SELECT symbol, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS valid_to, name, delist_date
FROM changes

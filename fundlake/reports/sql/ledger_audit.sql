-- The ledger items that cannot be right.
-- uses: fund_listings
WITH items AS (
    SELECT DISTINCT job, trim(item, E' \t\r\n') AS item FROM progress_ledger
    WHERE job IN ('etf_daily', 'adjust_factor', 'etf_nav', 'amount_fetch', 'amount_upsert')
), stored AS (
    SELECT 'etf_daily' AS job, split_part(symbol, '.', 1) AS item FROM stored_bars
    UNION SELECT 'etf_nav', split_part(symbol, '.', 1) FROM stored_nav
), findings AS (
    SELECT job, item,
        CASE
            WHEN job = 'amount_upsert' THEN if(regexp_full_match(item, '\d{4}-(0[1-9]|1[0-2])'), NULL, 'malformed')
            WHEN NOT regexp_full_match(item, '\d{6}') THEN 'malformed'
            WHEN item NOT IN (SELECT code FROM fund_listings) THEN 'unlisted'
            WHEN job IN ('etf_daily', 'etf_nav') AND stored.item IS NULL THEN 'no_rows'
        END AS finding
    FROM items LEFT JOIN stored USING (job, item)
)
SELECT * FROM findings WHERE finding IS NOT NULL

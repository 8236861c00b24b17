-- Each resumable job with each listed fund, and whether the ledger has it as finished.
-- uses: fund_listings
SELECT job, code,
    EXISTS (SELECT 1 FROM progress_ledger AS ledger
        WHERE ledger.job = work.job AND trim(item, E' \t\r\n') = code) AS finished
FROM (
    SELECT DISTINCT unnest(['etf_daily', 'adjust_factor', 'etf_nav']) AS job, code
    FROM fund_listings
    WHERE regexp_full_match(code, '\d{6}')
) AS work

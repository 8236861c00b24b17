-- The NAV table once all pages have been streamed.
-- uses: snapshot_navs, latest_navs
SELECT * FROM snapshot_navs ANTI JOIN latest_navs USING (date, symbol)
UNION ALL
SELECT * FROM latest_navs

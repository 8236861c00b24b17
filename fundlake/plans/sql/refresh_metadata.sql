-- The fund dimension.
-- uses: fund_listings, flatten_classification
SELECT symbol, name, coalesce(etf_type, '未分类') AS etf_type, coalesce(tracking_index, '') AS tracking_index,
    list_date, delist_date
FROM fund_listings LEFT JOIN flatten_classification USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1

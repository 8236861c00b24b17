-- One row per classified symbol.
WITH listed AS (
    SELECT category_pos, etf_type, unnest(mapping) AS entry, generate_subscripts(mapping, 1) AS pos FROM classification
), winners AS (
    SELECT entry.code AS symbol, last(etf_type ORDER BY category_pos, pos) AS etf_type,
        coalesce(last(entry.tracking_index ORDER BY category_pos, pos), '') AS tracking_index,
        count(*) AS entries, count(DISTINCT etf_type) AS categories
    FROM listed
    WHERE entry.code <> ''
    GROUP BY entry.code
)
SELECT symbol, etf_type, tracking_index,
    CASE WHEN tracking_index <> '' THEN raw_code || if(raw_code LIKE '399%', '.SZ', '.SH') END AS index_symbol,
    entries, categories
FROM (SELECT *, string_split(tracking_index, '.')[-1] AS raw_code FROM winners)

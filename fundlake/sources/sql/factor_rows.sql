-- The vendor's factors, typed and uncleaned.
WITH cells AS (
    SELECT seq, symbol, trim(date, E' \t\r\n') AS day,
        list_transform([fore_adjust, back_adjust], lambda cell: CASE
            WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
                AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE)
        END) AS number
    FROM tabular_factors
)
SELECT seq, symbol, split_part(symbol, '.', 1) AS code, number[1] AS fore_adjust, number[2] AS back_adjust,
    CASE
        WHEN day LIKE '0000%' THEN NULL
        WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')::DATE
        WHEN regexp_full_match(left(day, 10), '\d{4}-\d\d?-\d\d?') THEN TRY_CAST(left(day, 10) AS DATE)
    END AS date
FROM cells

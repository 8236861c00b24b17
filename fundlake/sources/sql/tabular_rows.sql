-- The all-text bar feed, typed and uncleaned.
WITH cells AS (
    SELECT seq, kind, symbol, fetched_at, date AS date_text, trim(date, E' \t\r\n') AS day,
        coalesce(upper(trim(is_st, E' \t\r\n')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS is_st,
        list_transform([open, high, low, close, volume, amount, preclose, pct_chg], lambda cell: CASE
            WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
                AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE)
        END) AS number
    FROM tabular_bars
)
SELECT seq, kind, symbol, split_part(symbol, '.', 1) AS code, fetched_at, date_text, is_st,
    CASE
        WHEN day LIKE '0000%' THEN NULL
        WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')::DATE
        WHEN regexp_full_match(left(day, 10), '\d{4}-\d\d?-\d\d?') THEN TRY_CAST(left(day, 10) AS DATE)
    END AS date,
    number[1] AS open, number[2] AS high, number[3] AS low, number[4] AS close,
    TRY_CAST(trunc(number[5]) AS BIGINT) AS volume, number[6] AS amount, number[7] AS preclose, number[8] AS pct_chg
FROM cells

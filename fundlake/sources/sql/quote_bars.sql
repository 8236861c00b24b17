-- Every bar of every quote payload. own_bars is 0 or null where an adjusted request fell back on the plain list.
-- uses: quote_entries
WITH listed AS (
    SELECT seq, code, fq_type, start_date, end_date, len(own) AS own_bars,
        unnest(series) AS bar, generate_subscripts(series, 1) - 1 AS pos
    FROM quote_entries
), cells AS (
    SELECT *, trim(bar ->> '$[0]', E' \t\r\n') AS day, string_split(code, '.')[-1] AS raw_code,
        list_transform(json_extract_string(bar, '$[*]'), lambda cell: CASE
            WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
                AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE)
        END) AS number
    FROM listed
)
SELECT seq, pos::INTEGER AS pos, code, fq_type, own_bars, start_date, start_date = end_date AS daily,
    regexp_full_match(code, '\d{6}') AS is_fund,
    code LIKE '%.%' AND regexp_full_match(raw_code, '\d{6}') AS is_index,
    raw_code || if(regexp_matches(raw_code, if(is_index, '^399', '^(15|16|0|3)')), '.SZ', '.SH') AS symbol,
    CASE
        WHEN day LIKE '0000%' THEN NULL
        WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')::DATE
        WHEN regexp_full_match(left(day, 10), '\d{4}-\d\d?-\d\d?') THEN TRY_CAST(left(day, 10) AS DATE)
    END AS date,
    number[2] AS open, number[4] AS high, number[5] AS low, number[3] AS close,
    TRY_CAST(trunc(number[6]) AS BIGINT) AS volume,
    coalesce(low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high, false) AS sound_prices
FROM cells

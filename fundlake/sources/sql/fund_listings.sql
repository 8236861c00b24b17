-- The listings of funds in all snapshots, with typed dates.
WITH named AS (
    SELECT * REPLACE (string_split(code, '.')[-1] AS code), listings.code AS dotted,
        list_transform([list_date, delist_date], lambda day: CASE
            WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?') AND day NOT LIKE '0000%' THEN TRY_CAST(day AS DATE)
        END) AS dates
    FROM listings
    WHERE contains(name, 'ETF')
)
SELECT seq, snapshot_date, dotted, code, name, dates[1] AS list_date, dates[2] AS delist_date,
    code || if(code LIKE '51%', '.SH', '.SZ') AS symbol
FROM named
WHERE left(code, 2) IN ('51', '15', '16')

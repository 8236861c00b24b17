-- Every turnover row that has a valid date.
SELECT seq, pos, code, CASE WHEN isfinite(amount) THEN amount END AS amount,
    CASE
        WHEN day LIKE '0000%' THEN NULL
        WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')::DATE
        WHEN regexp_full_match(left(day, 10), '\d{4}-\d\d?-\d\d?') THEN TRY_CAST(left(day, 10) AS DATE)
    END AS date
FROM (SELECT *, trim(datetime, E' \t\r\n') AS day FROM amount_bars)
WHERE date IS NOT NULL

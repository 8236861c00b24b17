-- Each quote payload with whether it has an entry for its code, and the three lists in that entry.
WITH keyed AS (
    SELECT *,
        CASE WHEN code LIKE '%.%' THEN replace(code, '.', '') WHEN code[1] IN ('5', '6') THEN 'sh' || code
            ELSE 'sz' || code END AS compact
    FROM kline_payloads
), opened AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.data."' || compact || '"') AS entry
    FROM keyed
)
SELECT seq, code, fq_type, start_date, end_date, fetched_at, payload,
    coalesce(json_type(entry) = 'OBJECT', false) AS has_entry,
    CASE WHEN json_type(entry, '$.day') = 'ARRAY' THEN json_extract(entry, '$.day[*]') END AS plain,
    CASE WHEN json_type(entry, '$.qfqday') = 'ARRAY' THEN json_extract(entry, '$.qfqday[*]') END AS forward,
    CASE WHEN json_type(entry, '$.hfqday') = 'ARRAY' THEN json_extract(entry, '$.hfqday[*]') END AS backward,
    CASE fq_type WHEN '' THEN plain WHEN 'qfq' THEN forward WHEN 'hfq' THEN backward END AS own,
    CASE WHEN len(own) > 0 THEN own WHEN fq_type IN ('qfq', 'hfq') THEN plain END AS series
FROM opened

-- Every document taken through every step of every order of the five filters.
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, CAST(step AS integer) AS step, filter_order[step] AS letter, filter_order[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, count(*) AS total, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad, failed
    FROM (
        SELECT doc_id, part, concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
        FROM texts
    ) LEFT JOIN labels USING (doc_id)
    GROUP BY part, failed
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(fails OR gone, 0, total))::bigint AS kept,
        sum(if(fails AND NOT gone, total, 0))::bigint AS removed,
        sum(if(fails AND gone, total, 0))::bigint AS redundant,
        sum(if(failed = letter, total, 0))::bigint AS unique_fails,
        sum(if(fails AND NOT gone, good, 0))::bigint AS good_lost,
        sum(if(fails AND NOT gone, bad, 0))::bigint AS toxic_lost
    FROM (
        SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS gone FROM judged, steps
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::bigint AS shapley FROM counted

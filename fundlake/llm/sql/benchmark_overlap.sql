-- The words of every document that lie in a window of the benchmark, by listing all windows of both.
WITH texts AS (
    SELECT row_number() OVER () AS line, id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT line, id, is_item, n_words, position,
           list(word) OVER (PARTITION BY line ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT line, id, is_item, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(greatest(len(words), 1))) AS position FROM texts)
), windows AS (
    SELECT DISTINCT id AS item_id, len(run) AS size, array_to_string(run, ' ') AS passage
    FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), hits AS (
    SELECT line, item_id, unnest(range(position, position + size)) AS hit
    FROM (SELECT line, position, array_to_string(run[:size], ' ') AS passage
          FROM runs, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (passage)
), totals AS (
    SELECT line, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY line
)
SELECT id AS doc_id, n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM runs LEFT JOIN totals USING (line)
WHERE NOT is_item AND position = 0

-- The quote requests that never gave a bar.
-- uses: quote_entries
SELECT code, fq_type, start_date, end_date, count(*) AS attempts, max(seq) AS last_seq,
    arg_max(CASE WHEN coalesce(payload, '') = '' THEN 'no_body' WHEN has_entry THEN 'no_bars' ELSE 'no_entry' END,
        seq) AS reason
FROM quote_entries
WHERE fq_type IN ('', 'qfq', 'hfq')
GROUP BY code, fq_type, start_date, end_date
HAVING count(*) FILTER (len(series) > 0) = 0

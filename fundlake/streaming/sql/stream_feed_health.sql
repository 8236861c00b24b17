-- Quote answers per feed and UTC hour.
-- uses: quote_entries
SELECT if(code LIKE '%.%', 'index', 'fund') AS feed,
    date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS payloads, count(*) FILTER (NOT has_entry) AS unusable,
    count(*) FILTER (has_entry AND (len(plain) > 0 OR len(forward) > 0
        OR len(backward) > 0) IS NOT TRUE) AS without_bars
FROM quote_entries
GROUP BY ALL

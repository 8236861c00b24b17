-- The true numbers of distinct codes and bars, which feed_distinct_counts estimates.
-- uses: amount_rows
SELECT period, count(*) AS row_count, count(DISTINCT code) AS codes, count(DISTINCT (code, date)) AS bars
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM amount_rows)
GROUP BY period

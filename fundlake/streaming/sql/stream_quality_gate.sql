-- Rows per UTC fetch date, kind and outcome.
-- uses: screened_tabular_rows
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, kind, coalesce(rule, 'OK') AS outcome,
    count(*) AS row_count
FROM screened_tabular_rows
GROUP BY ALL

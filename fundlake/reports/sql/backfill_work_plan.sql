-- The unfinished funds of each job, by calendar year.
-- uses: backfill_funds
SELECT job, code, make_date(year, 1, 1) AS start_date, least(make_date(year, 12, 31), newest) AS end_date
FROM (
    SELECT *, unnest(generate_series(2016, year(newest))) AS year
    FROM (SELECT *, (SELECT max(snapshot_date) FROM listings) AS newest FROM backfill_funds WHERE NOT finished)
)

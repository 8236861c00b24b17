-- Size, symbols, dates and columns of the snapshot tables.
SELECT 'stored_bars' AS table_name, count(*) AS record_count, count(DISTINCT symbol) AS symbol_count,
    min(date) AS first_date, max(date) AS last_date,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE stored_bars)) AS column_list
FROM stored_bars
UNION ALL
SELECT 'stored_nav' AS table_name, count(*) AS record_count, count(DISTINCT symbol) AS symbol_count,
    min(date) AS first_date, max(date) AS last_date,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE stored_nav)) AS column_list
FROM stored_nav
UNION ALL
SELECT 'staged_bars' AS table_name, count(*) AS record_count, count(DISTINCT symbol) AS symbol_count,
    min(date) AS first_date, max(date) AS last_date,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE staged_bars)) AS column_list
FROM staged_bars

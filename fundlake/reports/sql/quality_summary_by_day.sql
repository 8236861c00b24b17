-- Drops and warnings per kind and date.
-- uses: screened_tabular_rows
SELECT kind, date, count(*) AS input_count,
    count(*) FILTER (rule = 'C1') AS c1, count(*) FILTER (rule = 'C2') AS c2,
    count(*) FILTER (rule = 'C3') AS c3, count(*) FILTER (rule = 'C4') AS c4,
    count(*) FILTER (rule = 'C5') AS c5, count(*) FILTER (rule = 'C6') AS c6,
    count(*) FILTER (rule = 'C7') AS c7, count(*) FILTER (rule = 'D1') AS d1,
    count(*) FILTER (rule = 'V1') AS v1, count(*) FILTER (rule IS NULL) AS pass_count,
    CASE WHEN count(*) FILTER (warned AND amount IS DISTINCT FROM 0) = 0 THEN 0
        ELSE count(*) FILTER (warned AND (volume = 0 AND amount > 0 OR volume > 0 AND amount = 0)) END AS w1,
    count(*) FILTER (warned AND volume = 0) AS w2
FROM (SELECT *, coalesce(rule IN ('D1', 'V1'), true) AS warned FROM screened_tabular_rows)
GROUP BY kind, date

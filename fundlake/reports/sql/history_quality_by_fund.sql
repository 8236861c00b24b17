-- Drops per fund in the landed history.
-- uses: fund_history
SELECT code, count(*) AS input_count,
    count(*) FILTER (rule = 'C1') AS c1, count(*) FILTER (rule = 'C2') AS c2,
    count(*) FILTER (rule = 'C3') AS c3, count(*) FILTER (rule = 'C5') AS c5,
    count(*) FILTER (rule = 'C7') AS c7, count(*) FILTER (rule IS NULL) AS pass_count,
    count(*) FILTER (rule IS NULL AND volume = 0) AS w2
FROM fund_history
GROUP BY code

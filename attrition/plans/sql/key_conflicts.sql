WITH d AS (SELECT *, count(*) AS n FROM churn_extract GROUP BY ALL)
SELECT upper(trim(customerID)) AS norm_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(count(DISTINCT customerID) AS BIGINT) AS spellings
FROM d GROUP BY 1 HAVING sum(n) > 1

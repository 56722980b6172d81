SELECT CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract)

SELECT CAST(y AS INTEGER) AS churn, CAST(count(*) AS BIGINT) AS rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY y

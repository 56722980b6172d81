SELECT Churn AS value, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM churn_extract GROUP BY Churn ORDER BY rows DESC, value ASC NULLS LAST

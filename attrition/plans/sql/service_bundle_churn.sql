WITH r AS (
  SELECT CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y,
         (CASE WHEN OnlineSecurity = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN OnlineBackup = 'Yes' THEN 1 ELSE 0 END)
       + (CASE WHEN DeviceProtection = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN TechSupport = 'Yes' THEN 1 ELSE 0 END)
       + (CASE WHEN StreamingTV = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN StreamingMovies = 'Yes' THEN 1 ELSE 0 END) AS services
  FROM churn_extract)
SELECT CAST(services AS INTEGER) AS services, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate
FROM r GROUP BY services

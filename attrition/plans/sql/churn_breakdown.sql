SELECT 'gender' AS attribute, gender AS value, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY gender UNION ALL SELECT 'seniorcitizen' AS attribute, CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END AS value, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END UNION ALL SELECT 'contract' AS attribute, Contract AS value, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY Contract UNION ALL SELECT 'internetservice' AS attribute, InternetService AS value, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY InternetService UNION ALL SELECT 'paymentmethod' AS attribute, PaymentMethod AS value, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY PaymentMethod

SELECT CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN 'missing' WHEN MonthlyCharges < 0 THEN 'invalid' WHEN MonthlyCharges < 35 THEN '0-35' WHEN MonthlyCharges < 70 THEN '35-70' WHEN MonthlyCharges < 105 THEN '70-105' WHEN MonthlyCharges < 140 THEN '105-140' ELSE '140+' END AS band, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churned, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY 1

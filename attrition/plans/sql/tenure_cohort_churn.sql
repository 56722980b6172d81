SELECT CASE WHEN tenure IS NULL OR tenure < 0 THEN 'unknown' WHEN tenure = 0 THEN '0' WHEN tenure <= 12 THEN '1-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' ELSE '49+' END AS tenure_band, CAST(count(*) AS BIGINT) AS customers, CAST(sum(y) AS BIGINT) AS churned, sum(y) / count(*) AS churn_rate, avg(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS avg_monthly FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY 1

WITH s AS (SELECT avg(CAST(tenure AS DOUBLE)) AS tm, stddev_pop(CAST(tenure AS DOUBLE)) AS ts, avg(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS mm, stddev_pop(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS ms FROM churn_extract)
SELECT customerID AS customerid,
  CASE WHEN tenure IS NULL THEN NULL WHEN ts = 0 THEN 0.0 ELSE (tenure - tm) / ts END AS tenure_z,
  CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN MonthlyCharges WHEN ms = 0 THEN 0.0 ELSE (MonthlyCharges - mm) / ms END AS monthly_z FROM churn_extract, s

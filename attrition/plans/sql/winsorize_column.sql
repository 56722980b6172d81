SELECT customerID AS customerid, MonthlyCharges AS monthly_raw, CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN MonthlyCharges WHEN MonthlyCharges < 18.0 THEN 18.0 WHEN MonthlyCharges > 120.0 THEN 120.0 ELSE MonthlyCharges END AS monthlycharges FROM churn_extract

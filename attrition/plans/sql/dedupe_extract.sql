SELECT DISTINCT * FROM churn_extract

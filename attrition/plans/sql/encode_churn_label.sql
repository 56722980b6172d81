SELECT customerID AS customerid, Churn AS churn_text, CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS churn FROM churn_extract

SELECT customerID AS customerid, SeniorCitizen AS senior_raw, CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END AS seniorcitizen FROM churn_extract

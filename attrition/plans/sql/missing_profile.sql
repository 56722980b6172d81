SELECT 'customerID' AS column_name, CAST(count(*) FILTER (WHERE customerID IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE customerID IS NOT NULL AND trim(customerID) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE gender IS NOT NULL AND trim(gender) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'SeniorCitizen' AS column_name, CAST(count(*) FILTER (WHERE SeniorCitizen IS NULL) AS BIGINT) AS missing, CAST(0 AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'Partner' AS column_name, CAST(count(*) FILTER (WHERE Partner IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE Partner IS NOT NULL AND trim(Partner) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'Dependents' AS column_name, CAST(count(*) FILTER (WHERE Dependents IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE Dependents IS NOT NULL AND trim(Dependents) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'tenure' AS column_name, CAST(count(*) FILTER (WHERE tenure IS NULL) AS BIGINT) AS missing, CAST(0 AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'PhoneService' AS column_name, CAST(count(*) FILTER (WHERE PhoneService IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE PhoneService IS NOT NULL AND trim(PhoneService) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'MultipleLines' AS column_name, CAST(count(*) FILTER (WHERE MultipleLines IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE MultipleLines IS NOT NULL AND trim(MultipleLines) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'InternetService' AS column_name, CAST(count(*) FILTER (WHERE InternetService IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE InternetService IS NOT NULL AND trim(InternetService) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'OnlineSecurity' AS column_name, CAST(count(*) FILTER (WHERE OnlineSecurity IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE OnlineSecurity IS NOT NULL AND trim(OnlineSecurity) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'OnlineBackup' AS column_name, CAST(count(*) FILTER (WHERE OnlineBackup IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE OnlineBackup IS NOT NULL AND trim(OnlineBackup) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'DeviceProtection' AS column_name, CAST(count(*) FILTER (WHERE DeviceProtection IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE DeviceProtection IS NOT NULL AND trim(DeviceProtection) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'TechSupport' AS column_name, CAST(count(*) FILTER (WHERE TechSupport IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE TechSupport IS NOT NULL AND trim(TechSupport) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'StreamingTV' AS column_name, CAST(count(*) FILTER (WHERE StreamingTV IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE StreamingTV IS NOT NULL AND trim(StreamingTV) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'StreamingMovies' AS column_name, CAST(count(*) FILTER (WHERE StreamingMovies IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE StreamingMovies IS NOT NULL AND trim(StreamingMovies) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'Contract' AS column_name, CAST(count(*) FILTER (WHERE Contract IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE Contract IS NOT NULL AND trim(Contract) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'PaperlessBilling' AS column_name, CAST(count(*) FILTER (WHERE PaperlessBilling IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE PaperlessBilling IS NOT NULL AND trim(PaperlessBilling) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'PaymentMethod' AS column_name, CAST(count(*) FILTER (WHERE PaymentMethod IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE PaymentMethod IS NOT NULL AND trim(PaymentMethod) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'MonthlyCharges' AS column_name, CAST(count(*) FILTER (WHERE MonthlyCharges IS NULL OR isnan(MonthlyCharges)) AS BIGINT) AS missing, CAST(0 AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'TotalCharges' AS column_name, CAST(count(*) FILTER (WHERE TotalCharges IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND trim(TotalCharges) = '') AS BIGINT) AS blank, CAST(count(*) FILTER (WHERE TotalCharges IS NOT NULL AND trim(TotalCharges) <> '' AND CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END IS NULL) AS BIGINT) AS unreadable FROM churn_extract UNION ALL SELECT 'Churn' AS column_name, CAST(count(*) FILTER (WHERE Churn IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE Churn IS NOT NULL AND trim(Churn) = '') AS BIGINT) AS blank, CAST(0 AS BIGINT) AS unreadable FROM churn_extract

SELECT 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY gender UNION ALL SELECT 'Partner' AS column_name, Partner AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY Partner UNION ALL SELECT 'Dependents' AS column_name, Dependents AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY Dependents UNION ALL SELECT 'PhoneService' AS column_name, PhoneService AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY PhoneService UNION ALL SELECT 'MultipleLines' AS column_name, MultipleLines AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY MultipleLines UNION ALL SELECT 'InternetService' AS column_name, InternetService AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY InternetService UNION ALL SELECT 'OnlineSecurity' AS column_name, OnlineSecurity AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY OnlineSecurity UNION ALL SELECT 'OnlineBackup' AS column_name, OnlineBackup AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY OnlineBackup UNION ALL SELECT 'DeviceProtection' AS column_name, DeviceProtection AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY DeviceProtection UNION ALL SELECT 'TechSupport' AS column_name, TechSupport AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY TechSupport UNION ALL SELECT 'StreamingTV' AS column_name, StreamingTV AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY StreamingTV UNION ALL SELECT 'StreamingMovies' AS column_name, StreamingMovies AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY StreamingMovies UNION ALL SELECT 'Contract' AS column_name, Contract AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY Contract UNION ALL SELECT 'PaperlessBilling' AS column_name, PaperlessBilling AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY PaperlessBilling UNION ALL SELECT 'PaymentMethod' AS column_name, PaymentMethod AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY PaymentMethod UNION ALL SELECT 'Churn' AS column_name, Churn AS value, CAST(count(*) AS BIGINT) AS rows FROM churn_extract GROUP BY Churn

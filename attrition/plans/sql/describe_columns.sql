SELECT 'customerID' AS column_name, CAST(count(customerID) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(customerID), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(customerID) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(customerID), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(customerID) AS DOUBLE) END) AS stddev, min(customerID) AS min_text, max(customerID) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'gender' AS column_name, CAST(count(gender) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(gender), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(gender) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(gender), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(gender) AS DOUBLE) END) AS stddev, min(gender) AS min_text, max(gender) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'SeniorCitizen' AS column_name, CAST(count(SeniorCitizen) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(CAST(SeniorCitizen AS DOUBLE)) THEN CAST(SeniorCitizen AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(SeniorCitizen AS DOUBLE)) THEN CAST(SeniorCitizen AS DOUBLE) END) AS stddev, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, min(CASE WHEN NOT isnan(CAST(SeniorCitizen AS DOUBLE)) THEN CAST(SeniorCitizen AS DOUBLE) END) AS min_number, max(CASE WHEN NOT isnan(CAST(SeniorCitizen AS DOUBLE)) THEN CAST(SeniorCitizen AS DOUBLE) END) AS max_number FROM churn_extract UNION ALL SELECT 'Partner' AS column_name, CAST(count(Partner) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(Partner), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Partner) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(Partner), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Partner) AS DOUBLE) END) AS stddev, min(Partner) AS min_text, max(Partner) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'Dependents' AS column_name, CAST(count(Dependents) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(Dependents), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Dependents) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(Dependents), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Dependents) AS DOUBLE) END) AS stddev, min(Dependents) AS min_text, max(Dependents) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'tenure' AS column_name, CAST(count(tenure) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(CAST(tenure AS DOUBLE)) THEN CAST(tenure AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(tenure AS DOUBLE)) THEN CAST(tenure AS DOUBLE) END) AS stddev, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, min(CASE WHEN NOT isnan(CAST(tenure AS DOUBLE)) THEN CAST(tenure AS DOUBLE) END) AS min_number, max(CASE WHEN NOT isnan(CAST(tenure AS DOUBLE)) THEN CAST(tenure AS DOUBLE) END) AS max_number FROM churn_extract UNION ALL SELECT 'PhoneService' AS column_name, CAST(count(PhoneService) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(PhoneService), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PhoneService) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(PhoneService), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PhoneService) AS DOUBLE) END) AS stddev, min(PhoneService) AS min_text, max(PhoneService) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'MultipleLines' AS column_name, CAST(count(MultipleLines) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(MultipleLines), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(MultipleLines) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(MultipleLines), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(MultipleLines) AS DOUBLE) END) AS stddev, min(MultipleLines) AS min_text, max(MultipleLines) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'InternetService' AS column_name, CAST(count(InternetService) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(InternetService), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(InternetService) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(InternetService), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(InternetService) AS DOUBLE) END) AS stddev, min(InternetService) AS min_text, max(InternetService) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'OnlineSecurity' AS column_name, CAST(count(OnlineSecurity) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(OnlineSecurity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(OnlineSecurity) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(OnlineSecurity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(OnlineSecurity) AS DOUBLE) END) AS stddev, min(OnlineSecurity) AS min_text, max(OnlineSecurity) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'OnlineBackup' AS column_name, CAST(count(OnlineBackup) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(OnlineBackup), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(OnlineBackup) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(OnlineBackup), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(OnlineBackup) AS DOUBLE) END) AS stddev, min(OnlineBackup) AS min_text, max(OnlineBackup) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'DeviceProtection' AS column_name, CAST(count(DeviceProtection) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(DeviceProtection), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DeviceProtection) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(DeviceProtection), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DeviceProtection) AS DOUBLE) END) AS stddev, min(DeviceProtection) AS min_text, max(DeviceProtection) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'TechSupport' AS column_name, CAST(count(TechSupport) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(TechSupport), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TechSupport) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(TechSupport), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TechSupport) AS DOUBLE) END) AS stddev, min(TechSupport) AS min_text, max(TechSupport) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'StreamingTV' AS column_name, CAST(count(StreamingTV) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(StreamingTV), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(StreamingTV) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(StreamingTV), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(StreamingTV) AS DOUBLE) END) AS stddev, min(StreamingTV) AS min_text, max(StreamingTV) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'StreamingMovies' AS column_name, CAST(count(StreamingMovies) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(StreamingMovies), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(StreamingMovies) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(StreamingMovies), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(StreamingMovies) AS DOUBLE) END) AS stddev, min(StreamingMovies) AS min_text, max(StreamingMovies) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'Contract' AS column_name, CAST(count(Contract) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(Contract), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Contract) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(Contract), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Contract) AS DOUBLE) END) AS stddev, min(Contract) AS min_text, max(Contract) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'PaperlessBilling' AS column_name, CAST(count(PaperlessBilling) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(PaperlessBilling), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PaperlessBilling) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(PaperlessBilling), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PaperlessBilling) AS DOUBLE) END) AS stddev, min(PaperlessBilling) AS min_text, max(PaperlessBilling) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'PaymentMethod' AS column_name, CAST(count(PaymentMethod) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(PaymentMethod), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PaymentMethod) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(PaymentMethod), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PaymentMethod) AS DOUBLE) END) AS stddev, min(PaymentMethod) AS min_text, max(PaymentMethod) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'MonthlyCharges' AS column_name, CAST(count(MonthlyCharges) AS BIGINT) AS count, avg(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS stddev, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, min(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS min_number, max(CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END) AS max_number FROM churn_extract UNION ALL SELECT 'TotalCharges' AS column_name, CAST(count(TotalCharges) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END) AS stddev, min(TotalCharges) AS min_text, max(TotalCharges) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract UNION ALL SELECT 'Churn' AS column_name, CAST(count(Churn) AS BIGINT) AS count, avg(CASE WHEN regexp_full_match(trim(Churn), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Churn) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(Churn), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Churn) AS DOUBLE) END) AS stddev, min(Churn) AS min_text, max(Churn) AS max_text, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM churn_extract

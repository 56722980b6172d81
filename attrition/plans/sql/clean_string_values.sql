SELECT CASE WHEN trim(customerID) = '' THEN NULL ELSE trim(customerID) END AS customerID, CASE WHEN trim(gender) = '' THEN NULL ELSE trim(gender) END AS gender, SeniorCitizen, CASE WHEN trim(Partner) = '' THEN NULL ELSE trim(Partner) END AS Partner, CASE WHEN trim(Dependents) = '' THEN NULL ELSE trim(Dependents) END AS Dependents, tenure, CASE WHEN trim(PhoneService) = '' THEN NULL ELSE trim(PhoneService) END AS PhoneService, CASE WHEN trim(MultipleLines) = '' THEN NULL ELSE trim(MultipleLines) END AS MultipleLines, CASE WHEN trim(InternetService) = '' THEN NULL ELSE trim(InternetService) END AS InternetService, CASE WHEN trim(OnlineSecurity) = '' THEN NULL ELSE trim(OnlineSecurity) END AS OnlineSecurity, CASE WHEN trim(OnlineBackup) = '' THEN NULL ELSE trim(OnlineBackup) END AS OnlineBackup, CASE WHEN trim(DeviceProtection) = '' THEN NULL ELSE trim(DeviceProtection) END AS DeviceProtection, CASE WHEN trim(TechSupport) = '' THEN NULL ELSE trim(TechSupport) END AS TechSupport, CASE WHEN trim(StreamingTV) = '' THEN NULL ELSE trim(StreamingTV) END AS StreamingTV, CASE WHEN trim(StreamingMovies) = '' THEN NULL ELSE trim(StreamingMovies) END AS StreamingMovies, CASE WHEN trim(Contract) = '' THEN NULL ELSE trim(Contract) END AS Contract, CASE WHEN trim(PaperlessBilling) = '' THEN NULL ELSE trim(PaperlessBilling) END AS PaperlessBilling, CASE WHEN trim(PaymentMethod) = '' THEN NULL ELSE trim(PaymentMethod) END AS PaymentMethod, MonthlyCharges, CASE WHEN trim(TotalCharges) = '' THEN NULL ELSE trim(TotalCharges) END AS TotalCharges, CASE WHEN trim(Churn) = '' THEN NULL ELSE trim(Churn) END AS Churn FROM churn_extract

SELECT customerID AS customerid, gender AS gender, SeniorCitizen AS seniorcitizen, Partner AS partner, Dependents AS dependents, tenure AS tenure, PhoneService AS phoneservice, MultipleLines AS multiplelines, InternetService AS internetservice, OnlineSecurity AS onlinesecurity, OnlineBackup AS onlinebackup, DeviceProtection AS deviceprotection, TechSupport AS techsupport, StreamingTV AS streamingtv, StreamingMovies AS streamingmovies, Contract AS contract, PaperlessBilling AS paperlessbilling, PaymentMethod AS paymentmethod, MonthlyCharges AS monthlycharges, TotalCharges AS totalcharges, Churn AS churn FROM churn_extract

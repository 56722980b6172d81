WITH s AS (SELECT customerID AS customerid, gender AS gender, CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END AS seniorcitizen, Partner AS partner, Dependents AS dependents, tenure AS tenure, PhoneService AS phoneservice, MultipleLines AS multiplelines, InternetService AS internetservice, OnlineSecurity AS onlinesecurity, OnlineBackup AS onlinebackup, DeviceProtection AS deviceprotection, TechSupport AS techsupport, StreamingTV AS streamingtv, StreamingMovies AS streamingmovies, Contract AS contract, PaperlessBilling AS paperlessbilling, PaymentMethod AS paymentmethod, MonthlyCharges AS monthlycharges, coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0.0) AS totalcharges, CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS churn FROM churn_extract),
q AS (SELECT quantile_cont(totalcharges, 0.25) AS q1, quantile_cont(totalcharges, 0.75) AS q3 FROM s),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT s.customerid, s.gender, s.seniorcitizen, s.partner, s.dependents, s.tenure, s.phoneservice, s.multiplelines, s.internetservice, s.onlinesecurity, s.onlinebackup, s.deviceprotection, s.techsupport, s.streamingtv, s.streamingmovies, s.contract, s.paperlessbilling, s.paymentmethod, s.monthlycharges, CASE WHEN s.totalcharges < f.lower_fence THEN f.lower_fence WHEN s.totalcharges > f.upper_fence THEN f.upper_fence ELSE s.totalcharges END AS totalcharges, s.churn FROM s, f

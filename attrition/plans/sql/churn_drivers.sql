WITH g AS (SELECT 'internetservice' AS attribute, InternetService AS value, count(*) AS customers, sum(y) AS churners FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY InternetService UNION ALL SELECT 'onlinesecurity' AS attribute, OnlineSecurity AS value, count(*) AS customers, sum(y) AS churners FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY OnlineSecurity UNION ALL SELECT 'techsupport' AS attribute, TechSupport AS value, count(*) AS customers, sum(y) AS churners FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY TechSupport UNION ALL SELECT 'contract' AS attribute, Contract AS value, count(*) AS customers, sum(y) AS churners FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY Contract UNION ALL SELECT 'paymentmethod' AS attribute, PaymentMethod AS value, count(*) AS customers, sum(y) AS churners FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY PaymentMethod UNION ALL SELECT 'paperlessbilling' AS attribute, PaperlessBilling AS value, count(*) AS customers, sum(y) AS churners FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY PaperlessBilling),
o AS (SELECT sum(y) / count(*) AS overall FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract)),
l AS (SELECT attribute, value, customers, churners / customers AS churn_rate, CASE WHEN overall = 0 THEN NULL ELSE (churners / customers) / overall END AS lift FROM g, o)
SELECT attribute, value, CAST(customers AS BIGINT) AS customers, churn_rate, lift, CAST(rank() OVER (PARTITION BY attribute ORDER BY lift DESC NULLS LAST) AS INTEGER) AS rank FROM l

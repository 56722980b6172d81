WITH g AS (SELECT Contract AS contract, InternetService AS internetservice, PaymentMethod AS paymentmethod, count(*) AS customers, sum(y) AS churners, sum(y) / count(*) AS churn_rate FROM (SELECT *, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM churn_extract) GROUP BY 1, 2, 3 HAVING count(*) >= 30)
SELECT CAST(row_number() OVER (ORDER BY churn_rate DESC, customers DESC, contract ASC NULLS FIRST, internetservice ASC NULLS FIRST, paymentmethod ASC NULLS FIRST) AS INTEGER) AS rank,
  contract, internetservice, paymentmethod, CAST(customers AS BIGINT) AS customers, CAST(churners AS BIGINT) AS churners, churn_rate
FROM g ORDER BY rank LIMIT 10

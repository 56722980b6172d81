WITH l AS (SELECT 'contract' AS column_name, Contract AS value FROM churn_extract UNION ALL SELECT 'internetservice', InternetService FROM churn_extract UNION ALL SELECT 'paymentmethod', PaymentMethod FROM churn_extract),
c AS (SELECT column_name, value, count(*) AS rows FROM l GROUP BY 1, 2)
SELECT column_name, value, CAST(CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY column_name) ELSE row_number() OVER (PARTITION BY column_name ORDER BY (value IS NULL), rows DESC, value) - 1 END AS INTEGER) AS index, CAST(rows AS BIGINT) AS rows FROM c

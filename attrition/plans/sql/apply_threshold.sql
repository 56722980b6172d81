SELECT customerid, run_id, churn, probability, CAST(probability >= 0.4 AS INTEGER) AS decision FROM (SELECT DISTINCT * FROM churn_predictions)

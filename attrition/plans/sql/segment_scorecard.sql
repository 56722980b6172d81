WITH k AS (SELECT customerID AS customerid, min(Contract) AS contract FROM churn_extract GROUP BY 1),
p AS (SELECT p.*, k.contract FROM (SELECT DISTINCT * FROM churn_predictions) p LEFT JOIN k USING (customerid)),
c AS (SELECT run_id, contract, count(*) AS rows, count(*) FILTER (WHERE churn = 1 AND churn_prediction = 1) AS tp,
  count(*) FILTER (WHERE churn = 1 AND churn_prediction = 0) AS fn, count(*) FILTER (WHERE churn = 0 AND churn_prediction = 1) AS fp FROM p GROUP BY 1, 2)
SELECT run_id, contract, CAST(rows AS BIGINT) AS rows, CAST(tp AS BIGINT) AS tp, CAST(fn AS BIGINT) AS fn, CAST(fp AS BIGINT) AS fp,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision FROM c

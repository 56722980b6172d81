WITH run AS (SELECT run_id FROM model_runs WHERE model_name = 'gbt_smote' ORDER BY trained_at DESC, run_id DESC LIMIT 1),
c AS (SELECT customerid, max(probability) AS probability, count(*) AS lines FROM (SELECT DISTINCT * FROM churn_predictions) p WHERE run_id = (SELECT run_id FROM run) AND churn = 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, customerid) AS INTEGER) AS rank, customerid, probability, CAST(lines AS BIGINT) AS lines
FROM c ORDER BY probability DESC, customerid LIMIT 100

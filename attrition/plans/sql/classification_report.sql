WITH cells AS (SELECT run_id,
  count(*) FILTER (WHERE churn = 1 AND churn_prediction = 1) AS tp, count(*) FILTER (WHERE churn = 0 AND churn_prediction = 1) AS fp,
  count(*) FILTER (WHERE churn = 1 AND churn_prediction = 0) AS fn, count(*) FILTER (WHERE churn = 0 AND churn_prediction = 0) AS tn,
  count(*) AS rows FROM (SELECT DISTINCT * FROM churn_predictions) GROUP BY run_id),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
  (tp + tn) / rows AS accuracy, tp + fn AS s1, tn + fp AS s0 FROM cells),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM m)
SELECT run_id, '0' AS entry, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT run_id, 'accuracy', accuracy, accuracy, accuracy, rows FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / rows, (r0 * s0 + r1 * s1) / rows, (f1_0 * s0 + f1_1 * s1) / rows, rows FROM f

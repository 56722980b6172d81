WITH cells AS (SELECT run_id,
  count(*) FILTER (WHERE churn = 1 AND churn_prediction = 1) AS tp, count(*) FILTER (WHERE churn = 0 AND churn_prediction = 1) AS fp,
  count(*) FILTER (WHERE churn = 1 AND churn_prediction = 0) AS fn, count(*) FILTER (WHERE churn = 0 AND churn_prediction = 0) AS tn,
  count(*) AS rows FROM (SELECT DISTINCT * FROM churn_predictions) GROUP BY run_id),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
  (tp + tn) / rows AS accuracy, tp + fn AS s1, tn + fp AS s0 FROM cells),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM m), a AS (WITH p AS (SELECT DISTINCT * FROM churn_predictions), s AS (SELECT run_id, probability AS s, count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn = 0) AS neg FROM p GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM c GROUP BY run_id)
SELECT r.run_id, r.model_name, r.threshold, CAST(f.rows AS BIGINT) AS rows, a.auc, f.accuracy, f.p1 AS precision, f.r1 AS recall,
  CAST(rank() OVER (ORDER BY a.auc DESC NULLS LAST) AS INTEGER) AS rank
FROM model_runs r JOIN f ON r.run_id = f.run_id JOIN a ON r.run_id = a.run_id

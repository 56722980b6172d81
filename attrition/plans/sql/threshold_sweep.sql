WITH p AS (SELECT DISTINCT * FROM churn_predictions), t AS (SELECT unnest([0.5, 0.4, 0.3, 0.25]) AS threshold),
c AS (SELECT run_id, threshold, count(*) FILTER (WHERE churn = 1 AND probability >= threshold) AS tp, count(*) FILTER (WHERE churn = 0 AND probability >= threshold) AS fp,
  count(*) FILTER (WHERE churn = 1 AND probability < threshold) AS fn, count(*) FILTER (WHERE churn = 0 AND probability < threshold) AS tn FROM p, t GROUP BY 1, 2),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS re FROM c)
SELECT run_id, CAST(threshold AS DOUBLE) AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  (tp + tn) / (tp + fp + fn + tn) AS accuracy, pr AS precision, re AS recall, CASE WHEN pr + re = 0 THEN 0.0 ELSE 2 * pr * re / (pr + re) END AS f1 FROM m

WITH p AS (SELECT *, CASE WHEN probability >= 1 THEN 9 ELSE CAST(floor(10 * probability) AS INTEGER) END AS b FROM (SELECT DISTINCT * FROM churn_predictions)),
g AS (SELECT run_id, b AS bin, count(*) AS rows, avg(probability) AS mean_probability, count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate FROM p GROUP BY 1, 2)
SELECT run_id, CAST(bin AS INTEGER) AS bin, CAST(rows AS BIGINT) AS rows, mean_probability, churn_rate,
  sum(abs(mean_probability - churn_rate) * rows) OVER (PARTITION BY run_id) / sum(rows) OVER (PARTITION BY run_id) AS calibration_error
FROM g

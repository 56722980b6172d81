WITH d AS (SELECT run_id, count(*) AS distinct_rows, avg(CASE WHEN churn_prediction = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM (SELECT DISTINCT * FROM churn_predictions) GROUP BY 1),
a AS (SELECT run_id, count(*) AS rows, min(scored_at) AS first_scored, max(scored_at) AS last_scored FROM churn_predictions GROUP BY 1)
SELECT r.run_id, r.model_name, r.threshold, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows, CAST(coalesce(a.rows - d.distinct_rows, 0) AS BIGINT) AS repeated_rows,
  d.positive_rate, a.first_scored, a.last_scored FROM model_runs r LEFT JOIN a USING (run_id) LEFT JOIN d USING (run_id)

-- Active customers of each production run, held against every export dated after their scoring.
WITH scored AS (
  SELECT run_id, customerid, max(churn_prediction) AS flagged, CAST(max(scored_at) AS DATE) AS scored_on
  FROM churn_predictions GROUP BY 1, 2 HAVING max(churn) = 0
), followed AS (
  SELECT s.run_id, s.customerid, s.flagged, max(CASE WHEN u.Churn = 'Yes' THEN 1 ELSE 0 END) AS gone
  FROM scored s JOIN customer_updates u ON u.customerID = s.customerid AND u.extract_date > s.scored_on
  GROUP BY 1, 2, 3
)
SELECT r.run_id, r.trained_at, count(f.customerid) AS followed, coalesce(sum(f.flagged), 0) AS flagged, coalesce(sum(f.gone), 0) AS leavers,
  coalesce(sum(f.flagged * f.gone), 0) AS flagged_leavers,
  CASE WHEN sum(f.flagged) > 0 THEN sum(f.flagged * f.gone) / sum(f.flagged) END AS hit_rate,
  CASE WHEN sum(f.gone) > 0 THEN sum(f.flagged * f.gone) / sum(f.gone) END AS capture_rate
FROM model_runs r LEFT JOIN followed f ON f.run_id = r.run_id
WHERE r.model_name = 'gbt_smote' AND r.run_id IN (SELECT run_id FROM churn_predictions) GROUP BY 1, 2

-- Every run has all ten bins; a share below 0.0001 counts as 0.0001.
WITH scores AS (
  SELECT run_id, least(CAST(floor(10 * probability) AS INTEGER), 9) AS bin
  FROM (SELECT DISTINCT * FROM churn_predictions) WHERE run_id IN (SELECT run_id FROM model_runs WHERE model_name = 'gbt_smote')
), runs AS (
  SELECT s.run_id, r.trained_at, count(*) AS n FROM scores s JOIN model_runs r ON r.run_id = s.run_id GROUP BY 1, 2
), bins AS (
  SELECT DISTINCT bin FROM scores
), shares AS (
  SELECT r.run_id, b.bin, greatest(count(s.bin) / r.n, 0.0001) AS share
  FROM runs r CROSS JOIN bins b LEFT JOIN scores s ON s.run_id = r.run_id AND s.bin = b.bin GROUP BY r.run_id, b.bin, r.n
), base AS (
  SELECT bin, share FROM shares WHERE run_id = (SELECT run_id FROM runs ORDER BY trained_at, run_id LIMIT 1)
)
SELECT r.run_id, r.trained_at, r.n, sum((s.share - b.share) * ln(s.share / b.share)) AS psi
FROM runs r JOIN shares s ON s.run_id = r.run_id JOIN base b ON b.bin = s.bin GROUP BY 1, 2, 3

-- Each distinct published row looked up in the customer export and the run register.
WITH runs AS (
  SELECT DISTINCT run_id, threshold FROM model_runs
), customers AS (
  SELECT DISTINCT customerID, lower(trim(customerID)) AS id, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM churn_extract
), checked AS (
  SELECT p.run_id,
    p.customerid NOT IN (SELECT customerID FROM customers) AS unmatched,
    lower(trim(p.customerid)) NOT IN (SELECT id FROM customers) AS unknown,
    (lower(trim(p.customerid)), p.churn) NOT IN (SELECT (id, label) FROM customers) AS other_label,
    p.churn_prediction <> CASE WHEN p.probability >= r.threshold THEN 1 ELSE 0 END AS wrong_decision
  FROM (SELECT DISTINCT * FROM churn_predictions) p LEFT JOIN runs r ON r.run_id = p.run_id
)
SELECT coalesce(r.run_id, c.run_id) AS run_id, r.run_id IS NOT NULL AS known_run, count(c.run_id) AS rows,
  count(*) FILTER (c.unmatched) AS unmatched, count(*) FILTER (c.unknown) AS unknown,
  count(*) FILTER (c.other_label AND NOT c.unknown) AS wrong_label,
  CASE WHEN r.run_id IS NOT NULL THEN count(*) FILTER (c.wrong_decision) END AS wrong_decision
FROM checked c FULL JOIN runs r ON r.run_id = c.run_id GROUP BY r.run_id, c.run_id

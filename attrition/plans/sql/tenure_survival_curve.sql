-- Kaplan-Meier: the chance of surviving each tenure value in turn, multiplied up.
WITH seen AS (
  SELECT Contract AS contract, tenure, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS leavers
  FROM churn_extract WHERE tenure >= 0 GROUP BY 1, 2
), risk AS (
  SELECT a.contract, a.tenure, a.leavers, sum(b.n) AS at_risk
  FROM seen a JOIN seen b ON a.contract IS NOT DISTINCT FROM b.contract AND b.tenure >= a.tenure
  GROUP BY 1, 2, 3
)
SELECT a.contract, a.tenure, a.at_risk, a.leavers, product(1 - b.leavers / b.at_risk) AS survival
FROM risk a JOIN risk b ON a.contract IS NOT DISTINCT FROM b.contract AND b.tenure <= a.tenure
GROUP BY 1, 2, 3, 4

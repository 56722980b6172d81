-- Consecutive exported months of a customer, by whether the charge rose.
WITH newest AS (
  SELECT *, rank() OVER (PARTITION BY customerID, extract_date ORDER BY landed_at DESC) AS r FROM customer_updates
), months AS (
  SELECT customerID, extract_date, max(CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS charge,
    max(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS gone
  FROM newest WHERE r = 1 GROUP BY 1, 2
), pairs AS (
  SELECT *, lag(charge) OVER w AS old, lag(gone) OVER w AS had_left
  FROM months WINDOW w AS (PARTITION BY customerID ORDER BY extract_date)
), compared AS (
  SELECT customerID, gone, CASE WHEN charge > old THEN 'rose' ELSE 'stayed_or_fell' END AS price_change
  FROM pairs WHERE had_left = 0 AND charge IS NOT NULL AND old IS NOT NULL
), groups AS (
  SELECT 'rose' AS price_change UNION ALL SELECT 'stayed_or_fell'
)
SELECT g.price_change, count(customerID) AS comparisons, count(DISTINCT customerID) AS customers, coalesce(sum(gone), 0) AS leavers,
  CASE WHEN count(customerID) > 0 THEN sum(gone) / count(customerID) END AS churn_rate
FROM groups g LEFT JOIN compared c ON c.price_change = g.price_change GROUP BY 1

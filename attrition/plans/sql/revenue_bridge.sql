-- Every customer's revenue in every month, carried over months without an export, and how it differs from the month before.
WITH dates AS (
  SELECT DISTINCT extract_date AS d FROM customer_updates UNION ALL SELECT DATE '1900-01-01'
), newest AS (
  SELECT customerID, extract_date AS d, Churn, MonthlyCharges,
    rank() OVER (PARTITION BY customerID, extract_date ORDER BY landed_at DESC) AS r
  FROM customer_updates
  UNION ALL SELECT customerID, DATE '1900-01-01', Churn, MonthlyCharges, 1 FROM churn_extract
), months AS (
  SELECT customerID, d, max(CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS charge,
    max(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS gone
  FROM newest WHERE r = 1 GROUP BY 1, 2
), carried AS (
  SELECT c.customerID, dates.d, last_value(m.charge IGNORE NULLS) OVER w AS charge, last_value(m.gone IGNORE NULLS) OVER w AS gone
  FROM (SELECT DISTINCT customerID FROM months) c CROSS JOIN dates
  LEFT JOIN months m ON m.customerID = c.customerID AND m.d = dates.d
  WINDOW w AS (PARTITION BY c.customerID ORDER BY dates.d)
), revenue AS (
  SELECT customerID, d, coalesce(gone, 1) = 0 AS active, CASE WHEN gone = 0 THEN coalesce(charge, 0) ELSE 0 END AS now
  FROM carried
), compared AS (
  SELECT *, lag(now) OVER w AS was, lag(active) OVER w AS was_active
  FROM revenue WINDOW w AS (PARTITION BY customerID ORDER BY d)
)
SELECT d AS extract_date, sum(was) AS opening,
  sum(CASE WHEN active AND NOT was_active THEN now ELSE 0 END) AS gained,
  sum(CASE WHEN active AND was_active AND now > was THEN now - was ELSE 0 END) AS raised,
  sum(CASE WHEN active AND was_active AND now < was THEN was - now ELSE 0 END) AS lowered,
  sum(CASE WHEN was_active AND NOT active THEN was ELSE 0 END) AS lost,
  sum(now) AS closing
FROM compared WHERE d > DATE '1900-01-01' GROUP BY 1

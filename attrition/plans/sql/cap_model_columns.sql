WITH v AS (SELECT customerID AS customerid, CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges AS monthlycharges_raw, CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END AS monthlycharges, coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0.0) AS totalcharges FROM churn_extract),
q AS (SELECT quantile_cont(totalcharges, 0.25) AS t1, quantile_cont(totalcharges, 0.75) AS t3,
             quantile_cont(monthlycharges, 0.25) AS m1, quantile_cont(monthlycharges, 0.75) AS m3,
             quantile_cont(tenure, 0.25) AS n1, quantile_cont(tenure, 0.75) AS n3 FROM v),
f AS (SELECT 'totalcharges' AS column_name, t1 AS q1, t3 AS q3 FROM q UNION ALL SELECT 'monthlycharges', m1, m3 FROM q UNION ALL SELECT 'tenure', n1, n3 FROM q),
fences AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM f)
SELECT v.customerid,
  CASE WHEN v.tenure IS NULL THEN NULL WHEN v.tenure < t.lower_fence THEN t.lower_fence WHEN v.tenure > t.upper_fence THEN t.upper_fence ELSE v.tenure END AS tenure,
  CASE WHEN v.monthlycharges_raw IS NULL OR isnan(v.monthlycharges_raw) THEN v.monthlycharges_raw WHEN v.monthlycharges_raw < m.lower_fence THEN m.lower_fence WHEN v.monthlycharges_raw > m.upper_fence THEN m.upper_fence ELSE v.monthlycharges_raw END AS monthlycharges,
  CASE WHEN v.totalcharges < o.lower_fence THEN o.lower_fence WHEN v.totalcharges > o.upper_fence THEN o.upper_fence ELSE v.totalcharges END AS totalcharges
FROM v, (SELECT * FROM fences WHERE column_name = 'tenure') t, (SELECT * FROM fences WHERE column_name = 'monthlycharges') m, (SELECT * FROM fences WHERE column_name = 'totalcharges') o

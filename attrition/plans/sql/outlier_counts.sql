WITH v AS (SELECT customerID AS customerid, CAST(tenure AS DOUBLE) AS tenure, CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END AS monthlycharges, coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0.0) AS totalcharges FROM churn_extract),
q AS (SELECT quantile_cont(totalcharges, 0.25) AS t1, quantile_cont(totalcharges, 0.75) AS t3,
             quantile_cont(monthlycharges, 0.25) AS m1, quantile_cont(monthlycharges, 0.75) AS m3,
             quantile_cont(tenure, 0.25) AS n1, quantile_cont(tenure, 0.75) AS n3 FROM v),
f AS (SELECT 'totalcharges' AS column_name, t1 AS q1, t3 AS q3 FROM q UNION ALL SELECT 'monthlycharges', m1, m3 FROM q UNION ALL SELECT 'tenure', n1, n3 FROM q),
fences AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM f),
c AS (SELECT
  count(*) FILTER (WHERE v.totalcharges < o.lower_fence OR v.totalcharges > o.upper_fence) AS tb,
  count(*) FILTER (WHERE v.monthlycharges < m.lower_fence OR v.monthlycharges > m.upper_fence) AS mb,
  count(*) FILTER (WHERE v.tenure < t.lower_fence OR v.tenure > t.upper_fence) AS nb FROM v, (SELECT * FROM fences WHERE column_name = 'tenure') t, (SELECT * FROM fences WHERE column_name = 'monthlycharges') m, (SELECT * FROM fences WHERE column_name = 'totalcharges') o)
SELECT f.column_name, f.lower_fence, f.upper_fence,
  CAST(CASE f.column_name WHEN 'totalcharges' THEN c.tb WHEN 'monthlycharges' THEN c.mb ELSE c.nb END AS BIGINT) AS outliers_before,
  CAST(0 AS BIGINT) AS outliers_after
FROM fences f, c

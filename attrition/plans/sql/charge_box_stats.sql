WITH monthlycharges_v AS (SELECT MonthlyCharges AS x FROM churn_extract WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)),
totalcharges_v AS (SELECT coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0.0) AS x FROM churn_extract)
SELECT 'monthlycharges' AS column_name, q1, med AS median, q3,
  (SELECT min(x) FROM monthlycharges_v WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(x) FROM monthlycharges_v WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  CAST((SELECT count(*) FROM monthlycharges_v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers,
  CAST((SELECT count(*) FROM monthlycharges_v) AS BIGINT) AS values
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM monthlycharges_v) UNION ALL SELECT 'totalcharges' AS column_name, q1, med AS median, q3,
  (SELECT min(x) FROM totalcharges_v WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(x) FROM totalcharges_v WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  CAST((SELECT count(*) FROM totalcharges_v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers,
  CAST((SELECT count(*) FROM totalcharges_v) AS BIGINT) AS values
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM totalcharges_v)

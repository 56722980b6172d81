WITH v AS (SELECT CAST(tenure AS DOUBLE) AS tenure, CASE WHEN NOT isnan(CAST(MonthlyCharges AS DOUBLE)) THEN CAST(MonthlyCharges AS DOUBLE) END AS monthlycharges, coalesce(CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END, 0.0) AS totalcharges, CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS DOUBLE) AS churn FROM churn_extract) SELECT 'tenure' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL) < 2 OR stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL) = 0 OR stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(tenure, tenure) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL) / (stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL) * stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND tenure IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'tenure' AS column_a, 'monthlycharges' AS column_b, CASE WHEN count(*) FILTER (WHERE tenure IS NOT NULL AND monthlycharges IS NOT NULL) < 2 OR stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND monthlycharges IS NOT NULL) = 0 OR stddev_samp(monthlycharges) FILTER (WHERE tenure IS NOT NULL AND monthlycharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(tenure, monthlycharges) FILTER (WHERE tenure IS NOT NULL AND monthlycharges IS NOT NULL) / (stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND monthlycharges IS NOT NULL) * stddev_samp(monthlycharges) FILTER (WHERE tenure IS NOT NULL AND monthlycharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'tenure' AS column_a, 'totalcharges' AS column_b, CASE WHEN count(*) FILTER (WHERE tenure IS NOT NULL AND totalcharges IS NOT NULL) < 2 OR stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND totalcharges IS NOT NULL) = 0 OR stddev_samp(totalcharges) FILTER (WHERE tenure IS NOT NULL AND totalcharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(tenure, totalcharges) FILTER (WHERE tenure IS NOT NULL AND totalcharges IS NOT NULL) / (stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND totalcharges IS NOT NULL) * stddev_samp(totalcharges) FILTER (WHERE tenure IS NOT NULL AND totalcharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'tenure' AS column_a, 'churn' AS column_b, CASE WHEN count(*) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL) < 2 OR stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL) = 0 OR stddev_samp(churn) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(tenure, churn) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL) / (stddev_samp(tenure) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL) * stddev_samp(churn) FILTER (WHERE tenure IS NOT NULL AND churn IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'monthlycharges' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) FILTER (WHERE monthlycharges IS NOT NULL AND tenure IS NOT NULL) < 2 OR stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND tenure IS NOT NULL) = 0 OR stddev_samp(tenure) FILTER (WHERE monthlycharges IS NOT NULL AND tenure IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(monthlycharges, tenure) FILTER (WHERE monthlycharges IS NOT NULL AND tenure IS NOT NULL) / (stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND tenure IS NOT NULL) * stddev_samp(tenure) FILTER (WHERE monthlycharges IS NOT NULL AND tenure IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'monthlycharges' AS column_a, 'monthlycharges' AS column_b, CASE WHEN count(*) FILTER (WHERE monthlycharges IS NOT NULL AND monthlycharges IS NOT NULL) < 2 OR stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND monthlycharges IS NOT NULL) = 0 OR stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND monthlycharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(monthlycharges, monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND monthlycharges IS NOT NULL) / (stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND monthlycharges IS NOT NULL) * stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND monthlycharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'monthlycharges' AS column_a, 'totalcharges' AS column_b, CASE WHEN count(*) FILTER (WHERE monthlycharges IS NOT NULL AND totalcharges IS NOT NULL) < 2 OR stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND totalcharges IS NOT NULL) = 0 OR stddev_samp(totalcharges) FILTER (WHERE monthlycharges IS NOT NULL AND totalcharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(monthlycharges, totalcharges) FILTER (WHERE monthlycharges IS NOT NULL AND totalcharges IS NOT NULL) / (stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND totalcharges IS NOT NULL) * stddev_samp(totalcharges) FILTER (WHERE monthlycharges IS NOT NULL AND totalcharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'monthlycharges' AS column_a, 'churn' AS column_b, CASE WHEN count(*) FILTER (WHERE monthlycharges IS NOT NULL AND churn IS NOT NULL) < 2 OR stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND churn IS NOT NULL) = 0 OR stddev_samp(churn) FILTER (WHERE monthlycharges IS NOT NULL AND churn IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(monthlycharges, churn) FILTER (WHERE monthlycharges IS NOT NULL AND churn IS NOT NULL) / (stddev_samp(monthlycharges) FILTER (WHERE monthlycharges IS NOT NULL AND churn IS NOT NULL) * stddev_samp(churn) FILTER (WHERE monthlycharges IS NOT NULL AND churn IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'totalcharges' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) FILTER (WHERE totalcharges IS NOT NULL AND tenure IS NOT NULL) < 2 OR stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND tenure IS NOT NULL) = 0 OR stddev_samp(tenure) FILTER (WHERE totalcharges IS NOT NULL AND tenure IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(totalcharges, tenure) FILTER (WHERE totalcharges IS NOT NULL AND tenure IS NOT NULL) / (stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND tenure IS NOT NULL) * stddev_samp(tenure) FILTER (WHERE totalcharges IS NOT NULL AND tenure IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'totalcharges' AS column_a, 'monthlycharges' AS column_b, CASE WHEN count(*) FILTER (WHERE totalcharges IS NOT NULL AND monthlycharges IS NOT NULL) < 2 OR stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND monthlycharges IS NOT NULL) = 0 OR stddev_samp(monthlycharges) FILTER (WHERE totalcharges IS NOT NULL AND monthlycharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(totalcharges, monthlycharges) FILTER (WHERE totalcharges IS NOT NULL AND monthlycharges IS NOT NULL) / (stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND monthlycharges IS NOT NULL) * stddev_samp(monthlycharges) FILTER (WHERE totalcharges IS NOT NULL AND monthlycharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'totalcharges' AS column_a, 'totalcharges' AS column_b, CASE WHEN count(*) FILTER (WHERE totalcharges IS NOT NULL AND totalcharges IS NOT NULL) < 2 OR stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND totalcharges IS NOT NULL) = 0 OR stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND totalcharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(totalcharges, totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND totalcharges IS NOT NULL) / (stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND totalcharges IS NOT NULL) * stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND totalcharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'totalcharges' AS column_a, 'churn' AS column_b, CASE WHEN count(*) FILTER (WHERE totalcharges IS NOT NULL AND churn IS NOT NULL) < 2 OR stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND churn IS NOT NULL) = 0 OR stddev_samp(churn) FILTER (WHERE totalcharges IS NOT NULL AND churn IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(totalcharges, churn) FILTER (WHERE totalcharges IS NOT NULL AND churn IS NOT NULL) / (stddev_samp(totalcharges) FILTER (WHERE totalcharges IS NOT NULL AND churn IS NOT NULL) * stddev_samp(churn) FILTER (WHERE totalcharges IS NOT NULL AND churn IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'churn' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL) < 2 OR stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL) = 0 OR stddev_samp(tenure) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(churn, tenure) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL) / (stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL) * stddev_samp(tenure) FILTER (WHERE churn IS NOT NULL AND tenure IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'churn' AS column_a, 'monthlycharges' AS column_b, CASE WHEN count(*) FILTER (WHERE churn IS NOT NULL AND monthlycharges IS NOT NULL) < 2 OR stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND monthlycharges IS NOT NULL) = 0 OR stddev_samp(monthlycharges) FILTER (WHERE churn IS NOT NULL AND monthlycharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(churn, monthlycharges) FILTER (WHERE churn IS NOT NULL AND monthlycharges IS NOT NULL) / (stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND monthlycharges IS NOT NULL) * stddev_samp(monthlycharges) FILTER (WHERE churn IS NOT NULL AND monthlycharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'churn' AS column_a, 'totalcharges' AS column_b, CASE WHEN count(*) FILTER (WHERE churn IS NOT NULL AND totalcharges IS NOT NULL) < 2 OR stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND totalcharges IS NOT NULL) = 0 OR stddev_samp(totalcharges) FILTER (WHERE churn IS NOT NULL AND totalcharges IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(churn, totalcharges) FILTER (WHERE churn IS NOT NULL AND totalcharges IS NOT NULL) / (stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND totalcharges IS NOT NULL) * stddev_samp(totalcharges) FILTER (WHERE churn IS NOT NULL AND totalcharges IS NOT NULL)))) END AS correlation FROM v UNION ALL SELECT 'churn' AS column_a, 'churn' AS column_b, CASE WHEN count(*) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL) < 2 OR stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL) = 0 OR stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(churn, churn) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL) / (stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL) * stddev_samp(churn) FILTER (WHERE churn IS NOT NULL AND churn IS NOT NULL)))) END AS correlation FROM v

SELECT tenure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END IS NULL) AS BIGINT) AS missing_charges, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TotalCharges) AS DOUBLE) END IS NULL) / count(*) AS share FROM churn_extract GROUP BY tenure

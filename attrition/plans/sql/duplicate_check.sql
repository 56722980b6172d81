SELECT CAST(count(*) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM churn_extract)) AS BIGINT) AS distinct_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_extract)) AS BIGINT) AS duplicate_rows FROM churn_extract

SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' ELSE lower(column_type) END AS data_type FROM (DESCRIBE churn_extract)

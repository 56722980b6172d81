WITH r AS (SELECT DISTINCT * FROM customer_updates),
m AS (SELECT customerID, extract_date AS d, min(landed_at) AS t FROM customer_updates GROUP BY 1, 2),
n AS (SELECT r.*, (SELECT max(m.d) FROM m WHERE m.customerID = r.customerID AND m.d > r.extract_date AND m.t < r.landed_at) AS newer FROM r)
SELECT customerID AS customerid, extract_date, landed_at, source_file, newer AS newer_extract_date,
  CAST(date_diff('day', extract_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS delay_days
FROM n WHERE newer IS NOT NULL

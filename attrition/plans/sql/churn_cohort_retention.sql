-- A customer's state in a month is that of the last exported month up to it.
WITH months AS (
  SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS m FROM (SELECT DISTINCT extract_date FROM customer_updates)
), newest AS (
  SELECT *, rank() OVER (PARTITION BY customerID, extract_date ORDER BY landed_at DESC) AS r FROM customer_updates
), states AS (
  SELECT customerID, m, max(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS gone, min(tenure) AS tenure
  FROM newest JOIN months USING (extract_date) WHERE r = 1 GROUP BY 1, 2
), firsts AS (
  SELECT customerID, min(m) AS e FROM states GROUP BY 1
), entered AS (
  SELECT f.customerID, f.e, CASE WHEN s.tenure = 0 THEN '0' WHEN s.tenure BETWEEN 1 AND 12 THEN '1-12'
    WHEN s.tenure BETWEEN 13 AND 24 THEN '13-24' WHEN s.tenure BETWEEN 25 AND 48 THEN '25-48'
    WHEN s.tenure >= 49 THEN '49+' ELSE 'unknown' END AS band
  FROM firsts f JOIN states s ON s.customerID = f.customerID AND s.m = f.e WHERE s.gone = 0
), spans AS (
  SELECT 3 AS n UNION ALL SELECT 6 UNION ALL SELECT 12
), latest AS (
  SELECT x.customerID, n, max(s.m) AS m
  FROM entered x CROSS JOIN spans JOIN states s ON s.customerID = x.customerID AND s.m <= x.e + n - 1
  GROUP BY 1, 2
), followed AS (
  SELECT x.band, l.n, CASE WHEN x.e + l.n - 1 <= (SELECT count(*) FROM months) THEN 1 ELSE 0 END AS known, s.gone
  FROM entered x JOIN latest l ON l.customerID = x.customerID JOIN states s ON s.customerID = x.customerID AND s.m = l.m
)
SELECT band, n, sum(known) AS customers, sum(known * (1 - gone)) AS active,
  CASE WHEN sum(known) > 0 THEN sum(known * (1 - gone)) / sum(known) END AS retention
FROM followed GROUP BY 1, 2

WITH p AS (SELECT *, CASE WHEN probability >= 1 THEN 9 ELSE CAST(floor(10 * probability) AS INTEGER) END AS b FROM (SELECT DISTINCT * FROM churn_predictions)),
g AS (SELECT DISTINCT run_id FROM p), bins AS (SELECT run_id, CAST(b AS INTEGER) AS bin FROM g, range(0, 10) r(b))
SELECT bins.run_id, bins.bin, CAST(count(p.run_id) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE p.churn = 1) AS BIGINT) AS churners, avg(p.probability) AS mean_probability
FROM bins LEFT JOIN p ON p.run_id = bins.run_id AND p.b = bins.bin GROUP BY 1, 2

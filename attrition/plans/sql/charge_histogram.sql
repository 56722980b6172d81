WITH m AS (SELECT MonthlyCharges AS x FROM churn_extract WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)),
mq AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM m),
cv AS (SELECT CASE WHEN x < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1) WHEN x > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE x END AS v FROM m, mq),
st AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS a, quantile_cont(v, 0.75) AS b FROM cv),
w AS (SELECT n, lo, hi, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / (CASE WHEN b - a = 0 THEN (hi - lo) / (log2(n) + 1) ELSE least((hi - lo) / (log2(n) + 1), 2 * (b - a) * pow(n, -1.0 / 3)) END)) AS INTEGER) END AS k FROM st),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / k AS lower, CASE WHEN i = k THEN hi ELSE lo + i * (hi - lo) / k END AS upper FROM w, range(1, (SELECT k FROM w) + 1) r(i)),
c AS (SELECT CASE WHEN k = 1 THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / k)) AS INTEGER) + 1, k) END AS bin, count(*) AS rows FROM cv, w GROUP BY 1)
SELECT bins.bin, lower, upper, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows FROM bins LEFT JOIN c USING (bin)

WITH m AS (SELECT MonthlyCharges AS x FROM churn_extract WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)),
mq AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM m),
cv AS (SELECT CASE WHEN x < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1) WHEN x > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE x END AS v FROM m, mq),
st AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM cv),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 199 AS x FROM st, range(0, 200) r(j))
SELECT g.j, g.x, sum(exp(-0.5 * pow((g.x - cv.v) / st.h, 2))) / (st.n * st.h * sqrt(2 * pi())) AS density FROM g, cv, st GROUP BY g.j, g.x, st.n, st.h

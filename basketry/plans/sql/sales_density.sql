-- Gaussian kernel density of stored line total sales on 200 points.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
v AS (SELECT total_sales AS v FROM lines WHERE total_sales IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(COUNT(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199 AS x FROM range(200), s WHERE hi > lo)
SELECT point, x, AVG(exp(-0.5 * ((x - v) / h) * ((x - v) / h)) / (h * sqrt(2 * pi()))) AS density
FROM g, v, s GROUP BY point, x

-- Thirty equal-width bins of stored line total sales.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
v AS (SELECT total_sales AS v FROM lines WHERE total_sales IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 0 ELSE LEAST(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER), 29) END AS bin FROM v, b),
counts AS (SELECT bin, COUNT(*) AS c FROM binned GROUP BY 1),
grid AS (SELECT CAST(range AS INTEGER) AS bin, lo, hi FROM range(30), b WHERE lo IS NOT NULL AND (hi > lo OR range = 0))
SELECT g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * (hi - lo) / 30 END AS bin_start,
       CASE WHEN hi = lo THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 30 END AS bin_end,
       CAST(COALESCE(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c USING (bin)

-- Box-plot statistics of stored line total sales per store region.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
v AS (SELECT s.region AS g, l.total_sales AS v FROM lines l JOIN store_directory s ON regexp_replace(l.store_location, '^\s+|\s+$', '', 'g') = s.store_location
      WHERE s.region IS NOT NULL AND l.total_sales IS NOT NULL),
q AS (SELECT g, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS region, n AS value_count, q1, med AS median, q3,
       MIN(CASE WHEN v.v >= q1 - 1.5 * (q3 - q1) THEN v.v END) AS whisker_low,
       MAX(CASE WHEN v.v <= q3 + 1.5 * (q3 - q1) THEN v.v END) AS whisker_high,
       CAST(SUM(CASE WHEN v.v < q1 - 1.5 * (q3 - q1) OR v.v > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END) AS BIGINT) AS outlier_count
FROM q JOIN v USING (g) GROUP BY q.g, n, q1, med, q3 ORDER BY median DESC, region

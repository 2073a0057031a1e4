-- Correlation and least-squares line of line sales on price and on discount percentage.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
d AS (SELECT CAST(quantity AS DOUBLE) * unit_price AS sales, unit_price,
             CASE WHEN unit_price <> 0 THEN discount_applied / unit_price * 100 END AS dp FROM lines)
SELECT 'unit_price' AS driver, regr_count(sales, unit_price) AS pair_count,
       regr_sxy(sales, unit_price) / NULLIF(sqrt(regr_sxx(sales, unit_price) * regr_syy(sales, unit_price)), 0) AS correlation,
       regr_sxy(sales, unit_price) / NULLIF(regr_sxx(sales, unit_price), 0) AS slope,
       regr_avgy(sales, unit_price) - regr_sxy(sales, unit_price) / NULLIF(regr_sxx(sales, unit_price), 0) * regr_avgx(sales, unit_price) AS intercept
FROM d
UNION ALL
SELECT 'discount_percentage', regr_count(sales, dp),
       regr_sxy(sales, dp) / NULLIF(sqrt(regr_sxx(sales, dp) * regr_syy(sales, dp)), 0),
       regr_sxy(sales, dp) / NULLIF(regr_sxx(sales, dp), 0),
       regr_avgy(sales, dp) - regr_sxy(sales, dp) / NULLIF(regr_sxx(sales, dp), 0) * regr_avgx(sales, dp)
FROM d

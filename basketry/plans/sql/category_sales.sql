-- Sales per category, largest first.
WITH lines AS (SELECT DISTINCT * FROM retail_records)
SELECT product_category, COALESCE(SUM(CAST(quantity AS DOUBLE) * unit_price), 0) AS sales
FROM lines WHERE product_category IS NOT NULL GROUP BY 1 ORDER BY sales DESC, product_category

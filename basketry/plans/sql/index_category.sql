-- Categories numbered by line count.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
counts AS (SELECT product_category, COUNT(*) AS line_count FROM lines WHERE product_category IS NOT NULL GROUP BY 1)
SELECT product_category, line_count,
       CAST(row_number() OVER (ORDER BY line_count DESC, product_category) - 1 AS INTEGER) AS category_index
FROM counts

-- Month-number profile of the five best-selling products.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
top AS (SELECT product_id FROM dated GROUP BY 1 ORDER BY COALESCE(SUM(total_sales), 0) DESC, product_id LIMIT 5)
SELECT product_id, CAST(month(sale_date) AS INTEGER) AS month, COALESCE(SUM(total_sales), 0) AS total_sales
FROM dated WHERE product_id IN (SELECT product_id FROM top) GROUP BY 1, 2

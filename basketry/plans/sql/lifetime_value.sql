-- Simple lifetime value per customer.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
SELECT customer_id, COUNT(*) AS line_count, AVG(sales) AS avg_sales,
       CAST(date_diff('day', min(sale_date), max(sale_date)) AS INTEGER) AS lifespan_days,
       CASE WHEN AVG(sales) IS NULL THEN NULL
            WHEN date_diff('day', min(sale_date), max(sale_date)) = 0 THEN 0.0
            ELSE AVG(sales) * COUNT(*) * date_diff('day', min(sale_date), max(sale_date)) / 365.0 END AS customer_lifetime_value
FROM dated GROUP BY customer_id

-- Month-number mean line sales on every dated line.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
seasons AS (SELECT month(sale_date) AS m, AVG(sales) AS seasonal_avg_sales FROM dated GROUP BY 1)
SELECT d.transaction_id, d.line_number, CAST(s.m AS INTEGER) AS month, s.seasonal_avg_sales
FROM dated d JOIN seasons s ON month(d.sale_date) = s.m

-- Total, mean and count of monthly sales per month number.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
,
monthly AS (SELECT date_trunc('month', sale_date) AS m, COALESCE(SUM(sales), 0) AS sales FROM dated GROUP BY 1)
SELECT CAST(month(m) AS INTEGER) AS month, SUM(sales) AS total_sales, AVG(sales) AS average_sales, COUNT(sales) AS transaction_count
FROM monthly GROUP BY 1

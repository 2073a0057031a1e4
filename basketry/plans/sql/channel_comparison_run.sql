-- Sales, lines, sales per line and distinct customers per channel.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
SELECT channel, COALESCE(SUM(sales), 0) AS total_sales, COUNT(*) AS line_count,
       COALESCE(SUM(sales), 0) / COUNT(*) AS avg_basket_size, COUNT(DISTINCT customer_id) AS customer_count
FROM dated WHERE channel IS NOT NULL GROUP BY channel

-- Month total sales on every dated line.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
months AS (SELECT date_trunc('month', sale_date) AS m, COALESCE(SUM(sales), 0) AS month_sales FROM dated GROUP BY 1)
SELECT d.transaction_id, d.line_number, CAST(m.m AS DATE) AS month, m.month_sales
FROM dated d JOIN months m ON date_trunc('month', d.sale_date) = m.m

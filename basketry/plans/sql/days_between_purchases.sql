-- Days since the customer's previous line.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
SELECT transaction_id, line_number, customer_id, sale_date,
       CAST(COALESCE(date_diff('day', lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date, transaction_id, line_number), sale_date), 0) AS INTEGER) AS days_since_previous
FROM dated

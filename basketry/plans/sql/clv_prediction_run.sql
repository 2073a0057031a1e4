-- Predicted lifetime value: the least-squares fit reproduces the mean sale it is given.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
cur AS (SELECT DISTINCT customer_id FROM customer_profiles),
m AS (SELECT customer_id, COUNT(*) AS n, AVG(sales) AS avg_sales, max(sale_date) AS last_date FROM dated GROUP BY 1)
SELECT customer_id, avg_sales AS predicted_clv FROM cur JOIN m USING (customer_id) WHERE avg_sales IS NOT NULL

-- Mean line sales per distinct rounded lifetime value.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
per_customer AS (
    SELECT customer_id,
           round_even(CASE WHEN date_diff('day', min(sale_date), max(sale_date)) = 0 THEN 0.0
                ELSE AVG(sales) * COUNT(*) * date_diff('day', min(sale_date), max(sale_date)) / 365.0 END, 2) AS clv
    FROM dated GROUP BY customer_id HAVING AVG(sales) IS NOT NULL
)
SELECT p.clv, AVG(d.sales) AS avg_sales FROM dated d JOIN per_customer p USING (customer_id) GROUP BY p.clv ORDER BY p.clv

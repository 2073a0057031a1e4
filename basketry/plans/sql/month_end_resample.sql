-- Stored total sales per month-end, months without lines as 0.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
,
monthly AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS m, COALESCE(SUM(total_sales), 0) AS total_sales FROM dated GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM monthly)
SELECT last_day(grid.m) AS month_end, COALESCE(monthly.total_sales, 0) AS total_sales
FROM grid LEFT JOIN monthly USING (m)

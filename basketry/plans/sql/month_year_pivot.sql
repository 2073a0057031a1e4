-- Sales with month numbers as rows and the years 2020 and 2021 as columns.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
,
cells AS (SELECT CAST(month(sale_date) AS INTEGER) AS month, year(sale_date) AS year, COALESCE(SUM(sales), 0) AS sales FROM dated GROUP BY 1, 2)
SELECT month,
       MAX(CASE WHEN year = 2020 THEN sales END) AS "2020",
       MAX(CASE WHEN year = 2021 THEN sales END) AS "2021"
FROM cells GROUP BY month

-- Least-squares slope of line sales on line position.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
idx AS (SELECT sales, row_number() OVER (ORDER BY sale_date, transaction_id, line_number) - 1 AS t FROM dated WHERE sales IS NOT NULL),
s AS (SELECT COUNT(*) AS line_count, regr_sxy(sales, t) / NULLIF(regr_sxx(sales, t), 0) AS slope FROM idx)
SELECT line_count, slope, CASE WHEN slope > 0 THEN 'upward' WHEN slope < 0 THEN 'downward' ELSE 'flat' END AS trend FROM s

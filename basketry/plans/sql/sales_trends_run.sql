-- Weekly sales split into trailing-average trend, seasonal and residual parts (period 52).
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
weekly AS (SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week, COALESCE(SUM(sales), 0) AS sales FROM dated GROUP BY 1),
t AS (
    SELECT week, sales, row_number() OVER (ORDER BY week) - 1 AS t,
           CASE WHEN row_number() OVER (ORDER BY week) - 1 >= 52 THEN
               (SUM(sales) OVER (ORDER BY week ROWS BETWEEN 52 PRECEDING AND CURRENT ROW) - sales / 2
                - first_value(sales) OVER (ORDER BY week ROWS BETWEEN 52 PRECEDING AND CURRENT ROW) / 2) / 52 END AS trend
    FROM weekly
),
m AS (SELECT t % 52 AS phase, AVG(sales - trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY 1),
s AS (SELECT phase, m - AVG(m) OVER () AS seasonal FROM m)
SELECT week, sales, trend, s.seasonal, sales - trend - s.seasonal AS resid
FROM t LEFT JOIN s ON t.t % 52 = s.phase
WHERE (SELECT COUNT(*) FROM weekly) >= 104

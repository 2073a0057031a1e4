-- Majority churn class and mean daily sales baselines.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
c AS (SELECT churn, COUNT(*) AS n FROM cur WHERE churn IS NOT NULL GROUP BY 1),
daily AS (SELECT sale_date, COALESCE(SUM(sales), 0) AS y FROM dated GROUP BY 1)
SELECT 'churn' AS task, CAST((SELECT churn FROM c ORDER BY n DESC, churn LIMIT 1) AS DOUBLE) AS prediction,
       (SELECT MAX(n) / SUM(n) FROM c) AS score
UNION ALL
SELECT 'daily_sales', AVG(y), stddev_pop(y) FROM daily

-- Customers still buying in each month after the month of their first purchase.
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE)) AS month
    FROM retail_records
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(month) AS cohort FROM months WHERE customer_id IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS customer_count FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort, customer_count,
           unnest(range(0, date_diff('month', cohort, (SELECT MAX(month) FROM months)) + 1)) AS months_since
    FROM sizes
),
active AS (
    SELECT cohort, date_diff('month', cohort, month) AS months_since, COUNT(*) AS active_count
    FROM months JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(months_since AS INT) AS months_since, customer_count,
       COALESCE(active_count, 0) AS active_count, COALESCE(active_count, 0) / customer_count AS retention
FROM grid LEFT JOIN active USING (cohort, months_since)

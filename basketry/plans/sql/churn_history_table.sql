WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, channel, trim(store_location) AS store_location,
           distance_to_store, quantity, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), days AS (SELECT customer_id, sale_date, sales FROM lines WHERE sale_date IS NOT NULL),
snapshots AS (
    SELECT DISTINCT last_day(day) AS snapshot_date
    FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day FROM days)
    WHERE last_day(day) + 30 <= (SELECT max(sale_date) FROM days)
)
SELECT snapshot_date, customer_id, count(*) FILTER (sale_date <= snapshot_date) AS line_count,
       avg(sales) FILTER (sale_date <= snapshot_date) AS avg_sales,
       CAST(snapshot_date - max(sale_date) FILTER (sale_date <= snapshot_date) AS INT) AS recency_days,
       CASE WHEN count(*) FILTER (sale_date > snapshot_date) > 0 THEN 0 ELSE 1 END AS churned
FROM snapshots JOIN days ON sale_date <= snapshot_date + 30 GROUP BY snapshot_date, customer_id
HAVING count(*) FILTER (sale_date <= snapshot_date) > 0

WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, channel, trim(store_location) AS store_location,
           distance_to_store, quantity, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), visits AS (
    SELECT store_location, customer_id, sum(sales) AS sales, avg(distance_to_store) AS distance
    FROM lines SEMI JOIN store_directory USING (store_location) GROUP BY ALL
), counted AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS stores FROM visits)
SELECT store_location, count(customer_id) AS customers, count(*) FILTER (stores > 1) AS shared_customers,
       coalesce(sum(sales), 0) AS sales, median(distance) AS median_distance
FROM store_directory LEFT JOIN counted USING (store_location) GROUP BY store_location

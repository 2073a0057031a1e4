WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, channel, trim(store_location) AS store_location,
           distance_to_store, quantity, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), named AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, coalesce(region, 'Unknown') AS region,
           coalesce(product_category, 'Unknown') AS product_category, coalesce(channel, 'Unknown') AS channel,
           sales, quantity, transaction_id, customer_id
    FROM lines LEFT JOIN store_directory USING (store_location) WHERE sale_date IS NOT NULL
)
SELECT month, region, product_category, channel, coalesce(sum(sales), 0) AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT customer_id) AS customers
FROM named GROUP BY CUBE (month, region, product_category, channel) HAVING count(*) > 0

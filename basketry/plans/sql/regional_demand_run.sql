WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, trim(store_location) AS store, quantity,
           unit_price, discount_applied, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), units AS (
    SELECT region, product_category, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
    FROM lines JOIN store_directory ON store = store_location
    WHERE region IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL
), held AS (SELECT *, avg(units_sold) OVER (PARTITION BY region, product_category) AS mean_units FROM units)
SELECT *, CASE WHEN units_sold > mean_units THEN 'high' ELSE 'low' END AS demand FROM held

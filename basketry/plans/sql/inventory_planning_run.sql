WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, trim(store_location) AS store, quantity,
           unit_price, discount_applied, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), period AS (
    SELECT date_diff('day', min(sale_date), max(sale_date)) + 1 AS days FROM lines
), sold AS (
    SELECT product_id, sum(quantity) AS units FROM lines WHERE sale_date IS NOT NULL GROUP BY product_id
), products AS (
    SELECT product_id, max(product_stock) AS product_stock,
           min(CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                    THEN CAST(try_strptime(product_expiry_date, '%m-%d-%Y') AS DATE) END) AS expiry_date
    FROM product_catalog GROUP BY product_id
), paced AS (
    SELECT products.*, greatest(coalesce(units, 0) / days, 0) AS daily_units
    FROM products LEFT JOIN sold USING (product_id) CROSS JOIN period
)
SELECT product_id, product_stock, expiry_date, daily_units,
       CASE WHEN daily_units > 0 THEN product_stock / daily_units END AS days_of_cover,
       CASE WHEN product_stock IS NOT NULL AND expiry_date IS NOT NULL
            THEN greatest(product_stock - daily_units * greatest(date_diff('day', DATE '2021-12-31', expiry_date), 0), 0) END AS expiring_units
FROM paced

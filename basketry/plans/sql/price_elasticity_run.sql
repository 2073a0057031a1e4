WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, trim(store_location) AS store, quantity,
           unit_price, discount_applied, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
)
SELECT product_id, count(*) AS line_count,
       CASE WHEN count(DISTINCT unit_price) > 1 THEN regr_slope(ln(quantity), ln(unit_price)) END AS price_elasticity,
       CASE WHEN count(DISTINCT discount_applied) > 1 THEN regr_slope(ln(quantity), discount_applied) END AS discount_effect
FROM lines WHERE quantity > 0 AND unit_price > 0 GROUP BY product_id

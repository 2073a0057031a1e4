-- Promotion features per product.
WITH lines AS (SELECT DISTINCT * FROM retail_records)
SELECT product_id, SUM(total_sales) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       AVG(discount_applied) AS avg_discount, AVG(avg_items_per_transaction) AS avg_items_per_txn
FROM lines
WHERE quantity IS NOT NULL AND discount_applied IS NOT NULL AND total_sales IS NOT NULL AND avg_items_per_transaction IS NOT NULL
GROUP BY product_id

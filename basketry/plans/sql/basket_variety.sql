-- Quantity times the customer's distinct category count.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
variety AS (SELECT customer_id, COUNT(DISTINCT product_category) AS product_variety FROM lines GROUP BY 1)
SELECT l.transaction_id, l.line_number, l.customer_id, v.product_variety, CAST(l.quantity AS BIGINT) * v.product_variety AS basket_variety
FROM lines l JOIN variety v USING (customer_id)

-- Units, revenue and mean price per product.
WITH lines AS (SELECT DISTINCT * FROM retail_records)
SELECT product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity_sold,
       COALESCE(SUM(CAST(quantity AS DOUBLE) * unit_price), 0) AS total_revenue, AVG(unit_price) AS average_price
FROM lines GROUP BY product_id

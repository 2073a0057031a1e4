-- Top five products by stored total sales per channel.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
totals AS (SELECT channel, product_id, COALESCE(SUM(total_sales), 0) AS total_sales FROM lines WHERE channel IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY total_sales DESC, product_id) AS INTEGER) AS rank FROM totals)
SELECT channel, rank, product_id, total_sales FROM ranked WHERE rank <= 5

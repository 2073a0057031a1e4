-- Stored total sales per channel and hour.
WITH lines AS (SELECT DISTINCT * FROM retail_records)
SELECT channel, transaction_hour, COALESCE(SUM(total_sales), 0) AS total_sales
FROM lines WHERE channel IS NOT NULL GROUP BY 1, 2

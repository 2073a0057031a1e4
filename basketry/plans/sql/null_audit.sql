-- Null counts of every export column, copies included.
SELECT 'transaction_id' AS column_name, CAST(SUM(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'line_number' AS column_name, CAST(SUM(CASE WHEN line_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'transaction_date' AS column_name, CAST(SUM(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'customer_id' AS column_name, CAST(SUM(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'product_id' AS column_name, CAST(SUM(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'quantity' AS column_name, CAST(SUM(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'unit_price' AS column_name, CAST(SUM(CASE WHEN unit_price IS NULL OR isnan(unit_price) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'discount_applied' AS column_name, CAST(SUM(CASE WHEN discount_applied IS NULL OR isnan(discount_applied) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'payment_method' AS column_name, CAST(SUM(CASE WHEN payment_method IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'store_location' AS column_name, CAST(SUM(CASE WHEN store_location IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'transaction_hour' AS column_name, CAST(SUM(CASE WHEN transaction_hour IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'day_of_week' AS column_name, CAST(SUM(CASE WHEN day_of_week IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'week_of_year' AS column_name, CAST(SUM(CASE WHEN week_of_year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'month_of_year' AS column_name, CAST(SUM(CASE WHEN month_of_year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'avg_purchase_value' AS column_name, CAST(SUM(CASE WHEN avg_purchase_value IS NULL OR isnan(avg_purchase_value) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'purchase_frequency' AS column_name, CAST(SUM(CASE WHEN purchase_frequency IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'last_purchase_date' AS column_name, CAST(SUM(CASE WHEN last_purchase_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'avg_discount_used' AS column_name, CAST(SUM(CASE WHEN avg_discount_used IS NULL OR isnan(avg_discount_used) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'preferred_store' AS column_name, CAST(SUM(CASE WHEN preferred_store IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'online_purchases' AS column_name, CAST(SUM(CASE WHEN online_purchases IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'in_store_purchases' AS column_name, CAST(SUM(CASE WHEN in_store_purchases IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'avg_items_per_transaction' AS column_name, CAST(SUM(CASE WHEN avg_items_per_transaction IS NULL OR isnan(avg_items_per_transaction) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'total_returned_items' AS column_name, CAST(SUM(CASE WHEN total_returned_items IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'total_returned_value' AS column_name, CAST(SUM(CASE WHEN total_returned_value IS NULL OR isnan(total_returned_value) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'total_sales' AS column_name, CAST(SUM(CASE WHEN total_sales IS NULL OR isnan(total_sales) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'total_discounts_received' AS column_name, CAST(SUM(CASE WHEN total_discounts_received IS NULL OR isnan(total_discounts_received) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'total_items_purchased' AS column_name, CAST(SUM(CASE WHEN total_items_purchased IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'avg_spent_per_category' AS column_name, CAST(SUM(CASE WHEN avg_spent_per_category IS NULL OR isnan(avg_spent_per_category) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'max_single_purchase_value' AS column_name, CAST(SUM(CASE WHEN max_single_purchase_value IS NULL OR isnan(max_single_purchase_value) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'min_single_purchase_value' AS column_name, CAST(SUM(CASE WHEN min_single_purchase_value IS NULL OR isnan(min_single_purchase_value) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'channel' AS column_name, CAST(SUM(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'age' AS column_name, CAST(SUM(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'gender' AS column_name, CAST(SUM(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'income_bracket' AS column_name, CAST(SUM(CASE WHEN income_bracket IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'loyalty_program' AS column_name, CAST(SUM(CASE WHEN loyalty_program IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'membership_years' AS column_name, CAST(SUM(CASE WHEN membership_years IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'churn' AS column_name, CAST(SUM(CASE WHEN churn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'transactions_count' AS column_name, CAST(SUM(CASE WHEN transactions_count IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'average_spent' AS column_name, CAST(SUM(CASE WHEN average_spent IS NULL OR isnan(average_spent) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'days_since_last_purchase' AS column_name, CAST(SUM(CASE WHEN days_since_last_purchase IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'app_usage' AS column_name, CAST(SUM(CASE WHEN app_usage IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'website_visits' AS column_name, CAST(SUM(CASE WHEN website_visits IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'social_media_engagement' AS column_name, CAST(SUM(CASE WHEN social_media_engagement IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'product_category' AS column_name, CAST(SUM(CASE WHEN product_category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'product_name' AS column_name, CAST(SUM(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'product_brand' AS column_name, CAST(SUM(CASE WHEN product_brand IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'product_rating' AS column_name, CAST(SUM(CASE WHEN product_rating IS NULL OR isnan(product_rating) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'product_return_rate' AS column_name, CAST(SUM(CASE WHEN product_return_rate IS NULL OR isnan(product_return_rate) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'store_city' AS column_name, CAST(SUM(CASE WHEN store_city IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'store_state' AS column_name, CAST(SUM(CASE WHEN store_state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'store_zip_code' AS column_name, CAST(SUM(CASE WHEN store_zip_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'distance_to_store' AS column_name, CAST(SUM(CASE WHEN distance_to_store IS NULL OR isnan(distance_to_store) THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'holiday_season' AS column_name, CAST(SUM(CASE WHEN holiday_season IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'season' AS column_name, CAST(SUM(CASE WHEN season IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'weekend' AS column_name, CAST(SUM(CASE WHEN weekend IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records
UNION ALL
SELECT 'ingested_at' AS column_name, CAST(SUM(CASE WHEN ingested_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_count, COUNT(*) AS row_count FROM retail_records

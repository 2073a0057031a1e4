-- Pearson correlation and pair count for every ordered pair of numeric export columns.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
wide AS (
    SELECT row_number() OVER () AS row_id,
           CAST(transaction_id AS DOUBLE) AS transaction_id,
           CAST(line_number AS DOUBLE) AS line_number,
           CAST(customer_id AS DOUBLE) AS customer_id,
           CAST(product_id AS DOUBLE) AS product_id,
           CAST(quantity AS DOUBLE) AS quantity,
           CAST(unit_price AS DOUBLE) AS unit_price,
           CAST(discount_applied AS DOUBLE) AS discount_applied,
           CAST(transaction_hour AS DOUBLE) AS transaction_hour,
           CAST(week_of_year AS DOUBLE) AS week_of_year,
           CAST(month_of_year AS DOUBLE) AS month_of_year,
           CAST(avg_purchase_value AS DOUBLE) AS avg_purchase_value,
           CAST(avg_discount_used AS DOUBLE) AS avg_discount_used,
           CAST(online_purchases AS DOUBLE) AS online_purchases,
           CAST(in_store_purchases AS DOUBLE) AS in_store_purchases,
           CAST(avg_items_per_transaction AS DOUBLE) AS avg_items_per_transaction,
           CAST(total_returned_items AS DOUBLE) AS total_returned_items,
           CAST(total_returned_value AS DOUBLE) AS total_returned_value,
           CAST(total_sales AS DOUBLE) AS total_sales,
           CAST(total_discounts_received AS DOUBLE) AS total_discounts_received,
           CAST(total_items_purchased AS DOUBLE) AS total_items_purchased,
           CAST(avg_spent_per_category AS DOUBLE) AS avg_spent_per_category,
           CAST(max_single_purchase_value AS DOUBLE) AS max_single_purchase_value,
           CAST(min_single_purchase_value AS DOUBLE) AS min_single_purchase_value,
           CAST(age AS DOUBLE) AS age,
           CAST(membership_years AS DOUBLE) AS membership_years,
           CAST(churn AS DOUBLE) AS churn,
           CAST(transactions_count AS DOUBLE) AS transactions_count,
           CAST(average_spent AS DOUBLE) AS average_spent,
           CAST(days_since_last_purchase AS DOUBLE) AS days_since_last_purchase,
           CAST(website_visits AS DOUBLE) AS website_visits,
           CAST(product_rating AS DOUBLE) AS product_rating,
           CAST(product_return_rate AS DOUBLE) AS product_return_rate,
           CAST(distance_to_store AS DOUBLE) AS distance_to_store
    FROM lines
),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE value),
stats AS (
    SELECT a.name AS column_a, b.name AS column_b, COUNT(*) AS n,
           regr_sxy(b.value, a.value) / NULLIF(sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)), 0) AS c
    FROM long a JOIN long b USING (row_id)
    GROUP BY 1, 2
),
names AS (SELECT * FROM (VALUES ('transaction_id'), ('line_number'), ('customer_id'), ('product_id'), ('quantity'), ('unit_price'), ('discount_applied'), ('transaction_hour'), ('week_of_year'), ('month_of_year'), ('avg_purchase_value'), ('avg_discount_used'), ('online_purchases'), ('in_store_purchases'), ('avg_items_per_transaction'), ('total_returned_items'), ('total_returned_value'), ('total_sales'), ('total_discounts_received'), ('total_items_purchased'), ('avg_spent_per_category'), ('max_single_purchase_value'), ('min_single_purchase_value'), ('age'), ('membership_years'), ('churn'), ('transactions_count'), ('average_spent'), ('days_since_last_purchase'), ('website_visits'), ('product_rating'), ('product_return_rate'), ('distance_to_store')) t(name))
SELECT x.name AS column_a, y.name AS column_b,
       CASE WHEN COALESCE(s.n, 0) >= 2 THEN s.c END AS correlation,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS pair_count
FROM names x CROSS JOIN names y
LEFT JOIN stats s ON s.column_a = x.name AND s.column_b = y.name

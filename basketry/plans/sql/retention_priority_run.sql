WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, trim(store_location) AS store, quantity,
           unit_price, discount_applied, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), bought AS (
    SELECT customer_id, date_diff('day', max(sale_date), DATE '2021-12-31') AS recency_days,
           avg(sales) * count(*) * date_diff('day', min(sale_date), max(sale_date)) / 365 AS customer_lifetime_value
    FROM lines WHERE sale_date IS NOT NULL GROUP BY customer_id
), latest AS (
    SELECT customer_id, arg_max(struct_pack(email := email_subscriptions), updated_at).email AS email_subscriptions
    FROM customer_profiles GROUP BY customer_id
)
SELECT customer_id, recency_days, customer_lifetime_value, email_subscriptions,
       row_number() OVER (ORDER BY customer_lifetime_value DESC NULLS LAST, customer_id) AS priority
FROM bought LEFT JOIN latest USING (customer_id) WHERE recency_days > 30

-- Latest snapshot of every customer.
SELECT * FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1

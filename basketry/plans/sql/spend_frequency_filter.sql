-- Current customers inside the plotting bounds.
WITH cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT customer_id, transactions_count, average_spent FROM cur WHERE transactions_count <= 100 AND average_spent <= 500

-- Current customers per age and churn label.
WITH cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT age, churn, COUNT(*) AS customer_count FROM cur WHERE age IS NOT NULL AND churn IS NOT NULL GROUP BY 1, 2

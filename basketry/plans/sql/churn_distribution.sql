-- Count and share of current customers per churn label.
WITH cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT churn, COUNT(*) AS customer_count, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM cur WHERE churn IS NOT NULL GROUP BY churn

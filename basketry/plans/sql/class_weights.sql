-- Balanced churn class weights.
WITH cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
c AS (SELECT churn, COUNT(*) AS class_count FROM cur WHERE churn IS NOT NULL GROUP BY 1)
SELECT churn, class_count, SUM(class_count) OVER () / (COUNT(*) OVER () * class_count) AS weight FROM c

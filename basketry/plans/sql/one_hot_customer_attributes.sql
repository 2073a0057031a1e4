-- One-hot positions of income, app usage and engagement.
WITH cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
long AS (
    SELECT customer_id, 'income_bracket' AS attribute, COALESCE(income_bracket, 'Unknown') AS value FROM cur
    UNION ALL SELECT customer_id, 'app_usage', COALESCE(app_usage, 'Unknown') FROM cur
    UNION ALL SELECT customer_id, 'social_media_engagement', COALESCE(social_media_engagement, 'Unknown') FROM cur
),
vocab AS (
    SELECT attribute, value,
           CAST(row_number() OVER (PARTITION BY attribute ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS position,
           CAST(COUNT(*) OVER (PARTITION BY attribute) AS INTEGER) AS width
    FROM (SELECT DISTINCT attribute, value FROM long)
)
SELECT l.customer_id, l.attribute, l.value, v.position, v.width FROM long l JOIN vocab v USING (attribute, value)

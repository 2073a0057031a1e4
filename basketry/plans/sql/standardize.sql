-- Current customers' numeric attributes standardized with population stddev.
WITH cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(membership_years) mm, stddev_pop(membership_years) sm,
             avg(transactions_count) mt, stddev_pop(transactions_count) st, avg(average_spent) mv, stddev_pop(average_spent) sv,
             avg(days_since_last_purchase) md, stddev_pop(days_since_last_purchase) sd, avg(website_visits) mw, stddev_pop(website_visits) sw FROM cur)
SELECT customer_id,
       CASE WHEN sa = 0 AND age IS NOT NULL THEN 0.0 ELSE (age - ma) / sa END AS age,
       CASE WHEN sm = 0 AND membership_years IS NOT NULL THEN 0.0 ELSE (membership_years - mm) / sm END AS membership_years,
       CASE WHEN st = 0 AND transactions_count IS NOT NULL THEN 0.0 ELSE (transactions_count - mt) / st END AS transactions_count,
       CASE WHEN sv = 0 AND average_spent IS NOT NULL THEN 0.0 ELSE (average_spent - mv) / sv END AS average_spent,
       CASE WHEN sd = 0 AND days_since_last_purchase IS NOT NULL THEN 0.0 ELSE (days_since_last_purchase - md) / sd END AS days_since_last_purchase,
       CASE WHEN sw = 0 AND website_visits IS NOT NULL THEN 0.0 ELSE (website_visits - mw) / sw END AS website_visits
FROM cur, s

-- Area under the ROC curve of recency as a churn score.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
cur AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
last_sale AS (SELECT customer_id, max(sale_date) AS last_date FROM dated GROUP BY 1),
scored AS (
    SELECT c.customer_id, c.churn AS actual, date_diff('day', l.last_date, DATE '2021-12-31') AS recency,
           CASE WHEN date_diff('day', l.last_date, DATE '2021-12-31') > 30 THEN 1 ELSE 0 END AS predicted
    FROM cur c LEFT JOIN last_sale l USING (customer_id)
    WHERE c.churn IS NOT NULL
),
p AS (SELECT recency FROM scored WHERE recency IS NOT NULL AND actual = 1),
n AS (SELECT recency FROM scored WHERE recency IS NOT NULL AND actual <> 1)
SELECT (SELECT SUM(CASE WHEN p.recency > n.recency THEN 1.0 WHEN p.recency = n.recency THEN 0.5 ELSE 0.0 END) FROM p, n)
       / NULLIF((SELECT COUNT(*) FROM p) * (SELECT COUNT(*) FROM n), 0) AS auc,
       (SELECT COUNT(*) FROM p) AS positives, (SELECT COUNT(*) FROM n) AS negatives

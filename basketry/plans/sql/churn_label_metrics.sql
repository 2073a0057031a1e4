-- Accuracy, precision, recall and F1 of the 30-day recency rule.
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
m AS (SELECT COUNT(*) AS n, SUM(CASE WHEN actual = predicted THEN 1 ELSE 0 END) AS hit,
             SUM(CASE WHEN actual = 1 AND predicted = 1 THEN 1 ELSE 0 END) AS tp,
             SUM(CASE WHEN actual <> 1 AND predicted = 1 THEN 1 ELSE 0 END) AS fp,
             SUM(CASE WHEN actual = 1 AND predicted <> 1 THEN 1 ELSE 0 END) AS fn FROM scored),
r AS (SELECT n, hit, COALESCE(tp / NULLIF(tp + fp, 0), 1.0) AS precision, COALESCE(tp / NULLIF(tp + fn, 0), 1.0) AS recall FROM m)
SELECT hit / n AS accuracy, precision, recall,
       COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 1.0) AS f1, n AS support FROM r

-- Mean basket size and value over transactions.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
tx AS (
    SELECT transaction_id, CAST(SUM(quantity) AS DOUBLE) * SUM(unit_price) AS qp, SUM(CAST(quantity AS DOUBLE) * unit_price) AS v
    FROM lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1
)
SELECT AVG(qp) AS average_basket_size, AVG(v) AS average_basket_value, COUNT(*) AS transaction_count FROM tx

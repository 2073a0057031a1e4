WITH baskets AS (SELECT DISTINCT transaction_id, product_id FROM retail_records),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS transactions
    FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, transactions, transactions / a.n AS share_of_a, transactions / b.n AS share_of_b,
       transactions / a.n / (b.n / (SELECT count(DISTINCT transaction_id) FROM retail_records)) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b

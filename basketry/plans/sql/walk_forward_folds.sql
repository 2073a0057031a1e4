-- Walk-forward test fold of every dated line.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
),
pos AS (SELECT transaction_id, line_number, row_number() OVER (ORDER BY sale_date, transaction_id, line_number) - 1 AS position FROM dated),
s AS (SELECT CAST(floor(COUNT(*) / 10) AS BIGINT) AS s FROM dated)
SELECT transaction_id, line_number, position,
       CAST(CASE WHEN s.s > 0 AND position // s.s BETWEEN 1 AND 9 THEN position // s.s END AS INTEGER) AS test_fold
FROM pos, s

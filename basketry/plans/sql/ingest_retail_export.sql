-- Typed, valid, distinct lines of the export.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
SELECT transaction_id, line_number, sale_date, customer_id, product_id, quantity, unit_price, discount_applied, sales,
       CASE lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g'))
            WHEN 'credit card' THEN 'Credit Card' WHEN 'debit card' THEN 'Debit Card'
            WHEN 'cash' THEN 'Cash' WHEN 'mobile payment' THEN 'Mobile Payment'
            ELSE regexp_replace(payment_method, '^\s+|\s+$', '', 'g') END AS payment_method,
       channel, regexp_replace(store_location, '^\s+|\s+$', '', 'g') AS store_location, transaction_hour, ingested_at
FROM dated WHERE quantity IS NOT NULL AND unit_price IS NOT NULL

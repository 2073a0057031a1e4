-- Sales per store-directory region and month.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
SELECT s.region, CAST(date_trunc('month', d.sale_date) AS DATE) AS month, COALESCE(SUM(d.sales), 0) AS sales
FROM dated d JOIN store_directory s ON regexp_replace(d.store_location, '^\s+|\s+$', '', 'g') = s.store_location
WHERE s.region IS NOT NULL
GROUP BY 1, 2

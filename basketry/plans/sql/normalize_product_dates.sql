-- Catalog dates parsed from M-d-yyyy text.
SELECT product_id,
       CASE WHEN regexp_full_match(product_manufacture_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(product_manufacture_date, '%m-%d-%Y') AS DATE) END AS product_manufacture_date,
       CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m-%d-%Y') AS DATE) END AS product_expiry_date,
       product_shelf_life
FROM product_catalog

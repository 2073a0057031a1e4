-- Mean-filled copies of the catalog's numeric columns.
WITH m AS (SELECT avg(unit_price) AS mp, avg(product_rating) AS mr, avg(product_weight) AS mw, avg(product_review_count) AS mc FROM product_catalog)
SELECT product_id, unit_price, COALESCE(unit_price, mp) AS unit_price_imputed,
       product_rating, COALESCE(product_rating, mr) AS product_rating_imputed,
       product_weight, COALESCE(product_weight, mw) AS product_weight_imputed,
       product_review_count, COALESCE(product_review_count, CAST(trunc(mc) AS INTEGER)) AS product_review_count_imputed
FROM product_catalog, m

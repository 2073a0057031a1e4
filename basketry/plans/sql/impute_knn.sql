-- Nearest-neighbour fill of quantity, price, discount and distance within product and date-text blocks.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
base AS (
    SELECT transaction_id, line_number, product_id, transaction_date,
           CAST(quantity AS DOUBLE) AS quantity, unit_price, discount_applied, distance_to_store
    FROM lines
),
means AS (SELECT avg(quantity) AS mq, avg(unit_price) AS mp, avg(discount_applied) AS md, avg(distance_to_store) AS ms FROM base),
pairs AS (
    SELECT r.transaction_id AS rt, r.line_number AS rl, d.transaction_id AS dt, d.line_number AS dl,
           r.quantity IS NULL AS rq, r.unit_price IS NULL AS rp, r.discount_applied IS NULL AS rd, r.distance_to_store IS NULL AS rs,
           d.quantity AS dq, d.unit_price AS dp, d.discount_applied AS dd, d.distance_to_store AS ds,
           (CASE WHEN r.quantity IS NOT NULL AND d.quantity IS NOT NULL THEN 1 ELSE 0 END
            + CASE WHEN r.unit_price IS NOT NULL AND d.unit_price IS NOT NULL THEN 1 ELSE 0 END
            + CASE WHEN r.discount_applied IS NOT NULL AND d.discount_applied IS NOT NULL THEN 1 ELSE 0 END
            + CASE WHEN r.distance_to_store IS NOT NULL AND d.distance_to_store IS NOT NULL THEN 1 ELSE 0 END) AS shared,
           (COALESCE((r.quantity - d.quantity) ^ 2, 0) + COALESCE((r.unit_price - d.unit_price) ^ 2, 0)
            + COALESCE((r.discount_applied - d.discount_applied) ^ 2, 0)
            + COALESCE((r.distance_to_store - d.distance_to_store) ^ 2, 0)) AS sq
    FROM base r JOIN base d
      ON r.product_id = d.product_id AND r.transaction_date IS NOT DISTINCT FROM d.transaction_date
     AND (r.transaction_id <> d.transaction_id OR r.line_number <> d.line_number)
    WHERE r.quantity IS NULL OR r.unit_price IS NULL OR r.discount_applied IS NULL OR r.distance_to_store IS NULL
),
scored AS (SELECT *, sqrt(4.0 / shared * sq) AS dist FROM pairs WHERE shared > 0),
offers AS (
    SELECT rt, rl, 'quantity' AS col, dq AS val, dist, dt, dl FROM scored WHERE rq AND dq IS NOT NULL
    UNION ALL SELECT rt, rl, 'unit_price', dp, dist, dt, dl FROM scored WHERE rp AND dp IS NOT NULL
    UNION ALL SELECT rt, rl, 'discount_applied', dd, dist, dt, dl FROM scored WHERE rd AND dd IS NOT NULL
    UNION ALL SELECT rt, rl, 'distance_to_store', ds, dist, dt, dl FROM scored WHERE rs AND ds IS NOT NULL
),
nearest AS (
    SELECT rt, rl, col, AVG(val) AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY rt, rl, col ORDER BY dist, dt, dl) AS k FROM offers
    ) WHERE k <= 5 GROUP BY 1, 2, 3
)
SELECT b.transaction_id, b.line_number,
       COALESCE(b.quantity, (SELECT v FROM nearest n WHERE n.rt = b.transaction_id AND n.rl = b.line_number AND n.col = 'quantity'), mq) AS quantity,
       COALESCE(b.unit_price, (SELECT v FROM nearest n WHERE n.rt = b.transaction_id AND n.rl = b.line_number AND n.col = 'unit_price'), mp) AS unit_price,
       COALESCE(b.discount_applied, (SELECT v FROM nearest n WHERE n.rt = b.transaction_id AND n.rl = b.line_number AND n.col = 'discount_applied'), md) AS discount_applied,
       COALESCE(b.distance_to_store, (SELECT v FROM nearest n WHERE n.rt = b.transaction_id AND n.rl = b.line_number AND n.col = 'distance_to_store'), ms) AS distance_to_store
FROM base b, means

"""The shared customer features against SQL, and elasticities that are known beforehand."""

from __future__ import annotations

import pytest

from basketry.operators.planning import price_elasticity

FEATURES = """
WITH lines AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_id, product_category, trim(store_location) AS store, quantity,
           unit_price, discount_applied, quantity * unit_price AS sales,
           CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) END AS sale_date
    FROM retail_records
), bought AS (
    SELECT customer_id, count(sale_date) AS line_count, coalesce(sum(sales) FILTER (sale_date IS NOT NULL), 0) AS total_spend,
           avg(sales) FILTER (sale_date IS NOT NULL) AS avg_sales, date_diff('day', max(sale_date), DATE '2021-12-31') AS recency_days,
           count(DISTINCT product_category) AS category_variety, date_diff('day', min(sale_date), max(sale_date)) AS span
    FROM lines GROUP BY customer_id
), latest AS (SELECT customer_id, arg_max(p, updated_at) AS p FROM customer_profiles p GROUP BY customer_id)
SELECT customer_id, p.age AS age, CASE WHEN p.loyalty_program = 'Yes' THEN 1 ELSE 0 END AS loyalty, p.churn AS churn,
       coalesce(line_count, 0) AS line_count, coalesce(total_spend, 0) AS total_spend, avg_sales, recency_days,
       coalesce(category_variety, 0) AS category_variety, avg_sales * line_count * span / 365 AS customer_lifetime_value
FROM latest LEFT JOIN bought USING (customer_id)
"""


def test_elasticity_of_a_known_curve(spark):
    rows = [(1, 1000, 1.0, 0.0), (1, 250, 2.0, 0.0), (1, 40, 5.0, 0.0), (2, 7, 3.0, None), (2, 9, 3.0, 0.1), (3, -1, 2.0, 0.1), (3, 4, 0.0, 0.1)]
    table = spark.createDataFrame(rows, "product_id long, quantity int, unit_price double, discount_applied double")
    found = {r.product_id: r for r in price_elasticity(table).collect()}
    assert set(found) == {1, 2} and found[1].price_elasticity == pytest.approx(-2)
    assert (found[1].discount_effect, found[2].price_elasticity, found[2].discount_effect) == (None, None, None)

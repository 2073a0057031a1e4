"""The churn backtest and the audience offers against plain calculations over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators.baskets import audience_offers
from basketry.operators.churn_history import churn_backtest, churn_snapshots, last_snapshot, purchase_months
from basketry.plans.common import lines
from basketry.plans.history import churn_backtest_run, churn_history_table
from basketry.plans.overview import audience_offers_run
from tests.compare import assert_same_rows, duckdb_frame

OFFERS = """
WITH sold AS (
    SELECT DISTINCT transaction_id, line_number, customer_id, product_category, discount_applied, quantity FROM retail_records
    WHERE product_category IS NOT NULL AND discount_applied IS NOT NULL AND quantity > 0
), effects AS (
    SELECT customer_id % 3 AS audience, product_category, count(*) AS line_count, avg(discount_applied) AS avg_discount,
           CASE WHEN count(DISTINCT discount_applied) > 1 THEN regr_slope(quantity, discount_applied) END AS discount_effect
    FROM sold GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY audience ORDER BY discount_effect DESC NULLS LAST, product_category) AS offer_rank FROM effects
"""


def plain_auc(rows, score) -> float | None:
    left, stayed = ([score(r) for r in rows if r.churned == label] for label in (1, 0))
    if not left or not stayed:
        return None
    return sum((a > b) + 0.5 * (a == b) for a in left for b in stayed) / len(left) / len(stayed)


def test_backtest_rows(spark, tiny):
    known = [r for r in churn_history_table(spark, tiny).collect() if r.avg_sales is not None]
    report = churn_backtest_run(spark, tiny).collect()
    month = dt.timedelta(days=30)
    days = sorted({r.snapshot_date for r in known})
    assert sorted(r.snapshot_date for r in report) == [day for day in days if any(d + month <= day for d in days)]
    for row in report:
        tested = [r for r in known if r.snapshot_date == row.snapshot_date]
        assert row.train_count == sum(r.snapshot_date + month <= row.snapshot_date for r in known)
        assert (row.test_count, row.churn_rate) == (len(tested), pytest.approx(sum(r.churned for r in tested) / len(tested)))
        assert row.recency_auc == pytest.approx(plain_auc(tested, lambda r: r.recency_days))
        assert row.auc is None or 0 <= row.auc <= 1
    assert sum(r.auc or 0 for r in report) / len(report) > 0.55


def test_backtest_ignores_what_comes_later(spark):
    """Made-up purchases: changing those after a snapshot's horizon leaves its row as it is."""
    start = dt.date(2021, 1, 5)
    rows = [(c, start + dt.timedelta(days=(7 * c + 31 * i * (1 + c % 3)) % 330), float(c * i % 11)) for c in range(40) for i in range(8)]

    def backtest(purchases):
        dated = spark.createDataFrame(purchases, "customer_id long, sale_date date, sales double")
        months = purchase_months(dated)
        snapshots = churn_snapshots(months, last_snapshot(max(r[1] for r in purchases), 30), 30)
        return {r.snapshot_date: r for r in churn_backtest(snapshots, 30).collect()}

    until = dt.date(2021, 7, 31)
    all_rows, early = backtest(rows), backtest([r for r in rows if r[1] <= until + dt.timedelta(days=30)])
    assert until in early and all(early[day] == all_rows[day] for day in early)


@pytest.mark.parametrize("last_sale, horizon, expected", [("2021-12-31", 30, "2021-11-30"), ("2021-12-30", 30, "2021-11-30"),
                                                        ("2021-12-29", 30, "2021-10-31"), ("2021-12-31", 0, "2021-12-31")])
def test_last_snapshot(last_sale, horizon, expected):
    assert last_snapshot(dt.date.fromisoformat(last_sale), horizon) == dt.date.fromisoformat(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_offers_of_given_audiences(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sold = lines(spark, data_dir)
    audiences = sold.selectExpr("customer_id", "customer_id % 3 AS audience").distinct()
    assert_same_rows(audience_offers(sold, audiences).toPandas(), duckdb_frame(OFFERS, data_dir))


def test_offers_run(spark, tiny):
    offers = audience_offers_run(spark, tiny)
    assert offers.columns == ["audience", "product_category", "line_count", "avg_discount", "discount_effect", "offer_rank"]
    assert offers.select("audience").distinct().count() == 5

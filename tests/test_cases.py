"""Hand-computed cases on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.functions.dates import parse_mdy
from basketry.operators import cleaning, customers, features, trends
from basketry.operators.dashboard import distinct_by_combination, sales_cube
from basketry.operators.lines import current_customers, distinct_lines
from basketry.operators.models import sized_for_fitting
from basketry.operators.ordering import global_index


def test_parse_mdy_is_strict(spark):
    df = spark.createDataFrame([("1-5-2020",), ("2-30-2020",), ("junk",), ("2020-01-05",), (" 1-5-2020",),
                                ("12-31-2021",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_mdy("s")).collect()]
    assert got == [dt.date(2020, 1, 5), None, None, None, None, dt.date(2021, 12, 31), None]


def _dated(spark, rows):
    return spark.createDataFrame(rows, "transaction_id long, line_number int, customer_id long, sale_date date, "
                                       "quantity int, unit_price double, total_sales double")


def test_weeks_start_on_monday_and_iso_week_53(spark):
    df = _dated(spark, [(1, 1, 7, dt.date(2020, 1, 1), 1, 1.0, 1.0), (2, 1, 7, dt.date(2021, 1, 1), 1, 1.0, 2.0)])
    weeks = {r["week"] for r in trends.weekly_sales(df).collect()}
    assert dt.date(2019, 12, 30) in weeks
    iso = {r["week_of_year"]: r["total_sales"] for r in trends.week_of_year_sales(df).collect()}
    assert iso[53] == 2.0 and iso[1] == 1.0


def test_month_end_resample_fills_gaps(spark):
    df = _dated(spark, [(1, 1, 7, dt.date(2020, 1, 10), 1, 1.0, 5.0), (2, 1, 7, dt.date(2020, 3, 2), 1, 1.0, 7.0)])
    got = sorted((r["month_end"], r["total_sales"]) for r in trends.month_end_resample(df).collect())
    assert got == [(dt.date(2020, 1, 31), 5.0), (dt.date(2020, 2, 29), 0.0), (dt.date(2020, 3, 31), 7.0)]


def test_lifetime_value_and_gaps(spark):
    df = _dated(spark, [(1, 1, 7, dt.date(2021, 1, 1), 1, 100.0, 0.0), (2, 1, 7, dt.date(2021, 3, 15), 1, 300.0, 0.0),
                        (2, 2, 7, dt.date(2021, 3, 15), 1, None, 0.0), (3, 1, 8, dt.date(2021, 3, 15), 2, 1.0, 0.0)])
    clv = {r["customer_id"]: r for r in features.lifetime_value(df).collect()}
    assert clv[7]["lifespan_days"] == 73
    assert clv[7]["customer_lifetime_value"] == pytest.approx(200.0 * 3 * 73 / 365)
    assert clv[8]["customer_lifetime_value"] == 0.0
    gaps = {(r["transaction_id"], r["line_number"]): r["days_since_previous"]
            for r in features.days_between_purchases(df).collect()}
    assert gaps == {(1, 1): 0, (2, 1): 73, (2, 2): 0, (3, 1): 0}


def test_line_features_can_be_added_onto_rows_of_the_same_lines(spark):
    df = _dated(spark, [(i, 1, i % 3, dt.date(2021, 1 + i % 4, 1 + i), i, 2.0, 0.0) for i in range(20)]).withColumn(
        "product_category", F.concat(F.lit("c"), F.col("quantity") % 5))
    table = df.select("transaction_id", "line_number", "customer_id", "sale_date", "quantity")
    alone = []
    for add, names in ((features.monthly_sales_feature, ["month_sales"]), (features.seasonal_average_feature, ["seasonal_avg_sales"]),
                       (features.days_between_purchases, ["days_since_previous"]), (features.basket_variety, ["product_variety", "basket_variety"])):
        table = add(df, onto=table)
        alone.append((names, {r["transaction_id"]: [r[n] for n in names] for r in add(df).collect()}))
    got = table.collect()
    assert len(got) == 20
    assert all([r[n] for n in names] == values[r["transaction_id"]] for r in got for names, values in alone)


def test_subtotals_count_each_key_once(spark):
    places = spark.createDataFrame([(1, [0, 1]), (1, [0, 2]), (1, [0, 1]), (2, [0, 1])], "t long, _rows array<long>")
    counted = distinct_by_combination(places, "t", "n")
    assert {r["_row"]: r["n"] for r in counted.collect()} == {0: 2, 1: 2, 2: 1}
    lines = spark.createDataFrame([(1, 7, "a", "x", 2, 1.0), (1, 7, "a", "y", 1, 2.0), (2, 7, "b", "x", 1, None)],
                                  "transaction_id long, customer_id long, p string, q string, quantity int, sales double")
    got = {(r["p"], r["q"]): tuple(r)[2:] for r in sales_cube(lines, ["p", "q"]).collect()}
    assert got == {("a", "x"): (1.0, 2, 1, 1), ("a", "y"): (2.0, 1, 1, 1), ("b", "x"): (0.0, 1, 1, 1), ("a", None): (3.0, 3, 1, 1),
                   ("b", None): (0.0, 1, 1, 1), (None, "x"): (1.0, 3, 2, 1), (None, "y"): (2.0, 1, 1, 1), (None, None): (3.0, 4, 2, 1)}


def test_standardize_uses_population_stddev(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 4.0), (4, 5.0), (5, None)], "id long, v double")
    scaled, _ = customers.standardize(df, ["v"])
    got = {r["id"]: r["v"] for r in scaled.collect()}
    assert got[1] == pytest.approx(-2.5 / 2.0615528128)
    assert got[5] is None


def test_impute_mean_truncates_integers(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "id long, n int")
    got = {r["id"]: r["n_imputed"] for r in cleaning.impute_mean(df, ["n"]).collect()}
    assert got[3] == 1


def test_current_customers_takes_latest_snapshot(spark):
    t = dt.datetime
    df = spark.createDataFrame([(1, "Low", t(2021, 1, 1)), (1, "High", t(2021, 6, 1)), (1, "High", t(2021, 6, 1)),
                                (2, None, t(2020, 1, 1))], "customer_id long, app_usage string, updated_at timestamp_ntz")
    got = {r["customer_id"]: r["app_usage"] for r in current_customers(df).collect()}
    assert got == {1: "High", 2: None}


def test_distinct_lines_drops_copies(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (1, 2, 6.0)], "transaction_id long, line_number int, v double")
    assert distinct_lines(df).count() == 2


def test_global_index_is_a_dense_order(spark):
    # Repeated order values across many partitions, keyed by a unique id.
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.col("id"))
    got = global_index(df, ["g", "id"], "pos", partitions=13).orderBy("pos").toPandas()
    assert list(got["pos"]) == list(range(5000))
    assert list(zip(got["g"], got["id"])) == sorted(zip(got["g"], got["id"]))


def test_one_hot_positions_by_code_point(spark):
    df = spark.createDataFrame([(1, "Low", "High", None), (2, "High", "Medium", "Low")],
                               "customer_id long, income_bracket string, app_usage string, social_media_engagement string")
    got = {(r["customer_id"], r["attribute"]): (r["value"], r["position"], r["width"])
           for r in customers.one_hot_positions(df).collect()}
    assert got[(1, "social_media_engagement")] == ("Unknown", 1, 2)
    assert got[(2, "income_bracket")] == ("High", 0, 2)


def test_payment_method_trims_all_outer_white_space(spark):
    # Made up for the test: payment text with tabs, line breaks and odd case.
    df = spark.createDataFrame([("\tcash \n",), (" Credit Card",), ("MOBILE payment",), ("Voucher ",), (None,)], "p string")
    got = [r[0] for r in df.select(cleaning.canonical_payment("p")).collect()]
    assert got == ["Cash", "Credit Card", "Mobile Payment", "Voucher", None]


def _distance_to(pts, i):
    return np.sqrt(sum((pts[:, c] - pts[i, c]) ** 2 for c in range(pts.shape[1])))


@pytest.mark.parametrize("cell_lines", [3, 4096])
def test_neighbour_fill_equals_comparing_every_line(spark, cell_lines):
    rng = np.random.default_rng(4)
    cols = ["a", "b", "c", "d"]
    rows = [(i // 3, i % 3, int(i > 60) + int(i > 90), None if i % 2 else "day",
             *[None if rng.random() < 0.3 else float(rng.integers(0, 6)) for _ in cols]) for i in range(120)]
    lines = spark.createDataFrame(rows, "t long, n int, p long, day string, a double, b double, c double, d double").repartition(5)
    got = {(r.t, r.n): r for r in cleaning.impute_knn(lines, cols, ["t", "n"], ["p", "day"], 5, cell_lines).collect()}
    assert len(got) == len(rows)
    for row in rows:
        near = []
        for other in rows:
            both = [(x, y) for x, y in zip(row[4:], other[4:]) if x is not None and y is not None]
            if other[2:4] == row[2:4] and other[:2] != row[:2] and both:
                near.append((math.sqrt(4 / len(both) * sum((x - y) ** 2 for x, y in both)), other))
        near.sort(key=lambda x: (x[0], x[1][:2]))
        for i, c in enumerate(cols, start=4):
            known = [x[1][i] for x in near if x[1][i] is not None][:5] or [x[i] for x in rows if x[i] is not None]
            assert got[row[:2]][c] == pytest.approx(sum(known) / len(known) if row[i] is None else row[i])


def test_training_frames_fill_the_cores_and_keep_partitions_small(spark):
    rows = spark.range(60_000, numPartitions=1).select("id", (F.col("id") % 7).cast("double").alias("x"))
    sizes = sized_for_fitting(rows, rows_per_partition=8_000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) <= 8_100
    assert sized_for_fitting(rows).rdd.getNumPartitions() == min(3, spark.sparkContext.defaultParallelism)
    assert sized_for_fitting(rows.limit(1_000)).rdd.getNumPartitions() == 1

"""CSV that loses nothing, and what happens to records that don't fit. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.plans.export import load_csv_export
from basketry.sources.schemas import RETAIL_RECORDS
from basketry.sources.tables import read_csv, write_csv

SCHEMA = "a string, n long, x double, at timestamp_ntz, z string"
TEXTS = ["", None, " padded ", "\ttab\t", 'say "hi"', '"', '""', '"quoted"', "a,b", "back\\slash\\", '\\"', "line\nbreak", "line\r\nbreak", "\rlone", "ends\n",
         "007", "NULL", "null", "\\N", "é漢🎉", "#comment", "'single'", "NaN", ",", "1e5", " "]
AT = dt.datetime(2021, 3, 4, 5, 6, 7, 123457)


@pytest.mark.parametrize("last", [False, True])
def test_every_value_comes_back(spark, tmp_path, last):
    numbers = [(0, 0.1), (None, None), (-2**63, 1e-300), (2**63 - 1, -1.7976931348623157e308)]
    rows = [(t, *numbers[i % 4], None if i % 3 == 0 else AT, None if last else t) for i, t in enumerate(TEXTS)] * 2
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(2), f"{tmp_path}/t")
    back = read_csv(spark, f"{tmp_path}/t", spark.createDataFrame([], SCHEMA).schema, bad_record="_bad").collect()
    assert Counter(tuple(r)[:5] for r in back) == Counter(rows) and {r._bad for r in back} == {None}


def test_records_that_do_not_fit_are_kept_apart(spark, tmp_path):
    good = ["1", "2", "3-4-2021", *[""] * (len(RETAIL_RECORDS) - 3)]
    bad = [["one", *good[1:]], [*good[:-1], "yesterday"], good[:5], [*good, "more"]]
    lines = [",".join(x) for x in (RETAIL_RECORDS.fieldNames(), good, *bad, good)]
    (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
    loaded = load_csv_export(spark, f"{tmp_path}/export.csv", out=f"{tmp_path}/out")
    assert [(r.transaction_id, r.line_number, r.transaction_date, r.channel) for r in loaded.collect()] == [(1, 2, "3-4-2021", None)] * 2
    kept = spark.read.parquet(f"{tmp_path}/out/quarantine").select(F.trim("record")).collect()
    assert Counter(r[0] for r in kept) == Counter(lines[2:6])


def test_missing_exports_and_other_headers_are_refused(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV export at .*nowhere"):
        load_csv_export(spark, f"{tmp_path}/nowhere", out=f"{tmp_path}/a")
    (tmp_path / "other.csv").write_text(",".join(["wrong", *RETAIL_RECORDS.fieldNames()[1:]]) + "\n" + "," * (len(RETAIL_RECORDS) - 1) + "\n")
    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        load_csv_export(spark, f"{tmp_path}/other.csv", out=f"{tmp_path}/b")

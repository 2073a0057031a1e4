"""Cleaning: validation, normalisation, null audits and imputation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import flag_yes, line_sales, trim_space
from basketry.functions.dates import parse_mdy
from basketry.operators.lines import LINE_KEY

# Payment methods of the export, in their canonical spelling.
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Mobile Payment")

TYPED_LINE_COLUMNS = (
    "transaction_id", "line_number", "sale_date", "customer_id", "product_id", "quantity",
    "unit_price", "discount_applied", "sales", "payment_method", "channel", "store_location",
    "transaction_hour", "ingested_at",
)


def canonical_payment(col: Column | str) -> Column:
    """Trimmed payment method, written canonically when it matches one ignoring case."""
    trimmed = trim_space(col)
    out = trimmed
    for method in reversed(PAYMENT_METHODS):
        out = F.when(F.lower(trimmed) == method.lower(), F.lit(method)).otherwise(out)
    return out


def line_problem(df: DataFrame) -> Column:
    """Why a raw line is invalid, or null when it is valid."""
    return (F.when(parse_mdy("transaction_date").isNull(), F.lit("unreadable transaction_date"))
            .when(F.col("quantity").isNull(), F.lit("missing quantity"))
            .when(F.col("unit_price").isNull(), F.lit("missing unit_price")))


def typed_lines(valid: DataFrame) -> DataFrame:
    """Valid raw lines in the typed layout of the line table."""
    return valid.select(
        "transaction_id", "line_number", parse_mdy("transaction_date").alias("sale_date"),
        "customer_id", "product_id", "quantity", "unit_price", "discount_applied",
        line_sales().alias("sales"), canonical_payment("payment_method").alias("payment_method"),
        "channel", trim_space("store_location").alias("store_location"), "transaction_hour",
        "ingested_at")


def validate_lines(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw export rows into typed valid lines and a quarantine with a reason.

    Both outputs hold each ``(transaction_id, line_number)`` once.
    """
    checked = records.withColumn("_problem", line_problem(records))
    valid = typed_lines(checked.where(F.col("_problem").isNull())).dropDuplicates(list(LINE_KEY))
    quarantine = (checked.where(F.col("_problem").isNotNull())
                  .dropDuplicates(list(LINE_KEY))
                  .withColumnRenamed("_problem", "reason"))
    return valid, quarantine


def null_audit(df: DataFrame) -> DataFrame:
    """One row per column: null count (NaN counts for doubles) and the table's row count."""
    counts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(field.name))
    audit = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("null_count"))
               for f in df.schema.fields]
    return audit.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        "e.column_name", F.col("e.null_count").cast("long").alias("null_count"),
        F.col("_rows").cast("long").alias("row_count"))


def normalize_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse the listed ``M-d-yyyy`` text columns that exist into dates; bad text gives null."""
    return df.withColumns({c: parse_mdy(c) for c in cols if c in df.columns})


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def impute_mean(df: DataFrame, cols: list[str] | None = None, exclude: tuple[str, ...] = (),
                suffix: str = "_imputed") -> DataFrame:
    """Add ``<c>_imputed``: the value, or the column's mean over non-null values.

    Integer columns get the mean truncated toward zero. One aggregate computes
    every mean; its single row is broadcast back.
    """
    cols = cols if cols is not None else numeric_columns(df, exclude)
    if not cols:
        return df
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    types = {f.name: f.dataType for f in df.schema.fields}
    filled = {f"{c}{suffix}": F.coalesce(F.col(c), F.col(f"_mean_{c}").cast(types[c])) for c in cols}
    return df.crossJoin(F.broadcast(means)).withColumns(filled).drop(*means.columns)


def fill_unknown(df: DataFrame, value: str = "Unknown") -> DataFrame:
    """Null strings become ``Unknown``."""
    return df.na.fill(value, subset=[f.name for f in df.schema.fields
                                     if isinstance(f.dataType, T.StringType)])


def encode_flag(df: DataFrame, col: str, true_value: str = "Yes") -> DataFrame:
    """Replace a Yes/No text column with 1 for exactly ``true_value`` and 0 otherwise."""
    return df.withColumn(col, flag_yes(col, true_value))


def whole_cells(batches: Iterator[pa.RecordBatch], least_rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of about ``least_rows`` that hold all rows of each ``_cell``; rows come sorted by it."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        cells = np.asarray(batch.column("_cell"))
        if size >= least_rows and cells[0] != cells[-1]:
            last = int(np.flatnonzero(cells != cells[-1])[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
            held = [batch.slice(last)]
            size = held[0].num_rows
    if held:
        yield pa.Table.from_batches(held)


def nearest_offers(table: pa.Table, cols: list[str], key: list[str], group: list[str], k: int,
                   most_pairs: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """For every null of the lines that ask, the ``k`` nearest lines of the same group that have a value.

    Rows come sorted by group, then lines that offer before those that ask, then key.
    """
    codes = {c: np.asarray(table[c].combine_chunks().dictionary_encode().indices.fill_null(-1)) for c in [*key, *group]}
    asks = np.asarray(table["_asks"])
    edges = np.flatnonzero(np.concatenate([[True], np.any([np.diff(codes[c]) != 0 for c in group], axis=0), [True]]))
    own = np.searchsorted(edges, np.flatnonzero(asks), side="right") - 1
    offering = np.concatenate([[0], np.cumsum(~asks)])
    askers, first, sizes = np.flatnonzero(asks), edges[own], offering[edges[own + 1]] - offering[edges[own]]
    known = {c: np.asarray(table[c].is_valid()) for c in cols}
    values = {c: np.asarray(table[c].fill_null(0.0)) for c in cols}
    ends, at = np.cumsum(sizes), 0
    while at < len(askers):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_pairs, side="right")))
        lengths = sizes[at:to]
        r = np.repeat(askers[at:to], lengths)
        d = np.arange(len(r)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first[at:to], lengths)
        at = to
        other = np.any([codes[c][r] != codes[c][d] for c in key], axis=0)
        r, d = r[other], d[other]
        both = {c: known[c][r] & known[c][d] for c in cols}
        shared = sum(both[c].astype(np.int64) for c in cols)
        squares = sum(np.where(both[c], (values[c][r] - values[c][d]) ** 2, 0.0) for c in cols)
        distance = np.sqrt(len(cols) / np.maximum(shared, 1) * squares)
        for c in cols:
            fits = np.flatnonzero((shared > 0) & ~known[c][r] & known[c][d])
            fits = fits[np.lexsort((d[fits], distance[fits], r[fits]))]
            start = np.flatnonzero(np.diff(r[fits], prepend=-1))
            fits = fits[np.arange(len(fits)) - np.repeat(start, np.diff(np.append(start, len(fits)))) < k]
            lines = {f"{side}_{name}": table[name].take(pa.array(rows[fits])).combine_chunks() for side, rows in (("r", r), ("d", d)) for name in key}
            yield pa.RecordBatch.from_pydict({**lines, "_dist": distance[fits], "col": pa.array([c] * len(fits), pa.string()),
                                              "val": values[c][d[fits]]})


def impute_knn(lines: DataFrame, cols: list[str], key: list[str], block: list[str],
               k: int = 5, cell_lines: int = 4096) -> DataFrame:
    """Fill nulls in ``cols`` from the ``k`` nearest lines of the same block.

    Distance over columns present in both lines is
    ``sqrt(len(cols) / shared * sum of squared differences)``; lines sharing
    no column are not neighbours. For each null, donors are the other lines
    of the block that have that column; the value becomes the donors' mean
    over the nearest ``k`` (ties by key), or the column mean without donors.

    Only incomplete lines are compared with the lines of their block, in the task that holds them, and
    only the nearest are written. Blocks over ``cell_lines`` are cut into cells that meet in tasks of their own.
    """
    base = lines.select(*key, *block, *[F.col(c).cast("double").alias(c) for c in cols])
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    # At most one row per ``cell_lines`` lines.
    large = base.groupBy(*[F.col(c).alias(f"_of_{c}") for c in block]).agg(
        F.ceil(F.count_if(missing) / cell_lines).cast("int").alias("_r"), F.ceil(F.count(F.lit(1)) / cell_lines).cast("int").alias("_d")).where("_d > 1")
    same_block = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in block])
    asking, offering = F.greatest(F.coalesce("_r", F.lit(1)), F.lit(1)), F.coalesce("_d", F.lit(1))
    place = lambda cells: F.pmod(F.xxhash64(*key), cells).cast("int")
    role = lambda asks, r, d: F.struct(F.lit(asks).alias("_asks"), r.alias("_r"), d.alias("_d"))
    offers = F.transform(F.sequence(F.lit(0), asking - 1), lambda r: role(False, r, place(offering)))
    requests = F.transform(F.sequence(F.lit(0), offering - 1), lambda d: role(True, place(asking), d))
    group = [*block, "_r", "_d"]
    cells = (base.join(F.broadcast(large), same_block, "left")
             .select(*key, *block, *cols, F.explode(F.when(missing, F.concat(offers, requests)).otherwise(offers)).alias("role"))
             .select(*key, *block, *cols, "role.*").withColumn("_cell", F.xxhash64(*group))
             .repartition("_cell").sortWithinPartitions("_cell", *group, "_asks", *key))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batch for batch in batches if batch.num_rows):
            yield from nearest_offers(table, cols, key, group, k)

    ids = [f"{side}_{c} {base.schema[c].dataType.simpleString()}" for side in "rd" for c in key]
    candidates = cells.mapInArrow(search, ", ".join([*ids, "_dist double", "col string", "val double"]))
    nearest = Window.partitionBy(*[f"r_{c}" for c in key], "col").orderBy(
        "_dist", *[f"d_{c}" for c in key])
    filled = (candidates.withColumn("_rank", F.row_number().over(nearest))
              .where(F.col("_rank") <= k)
              .groupBy(*[f"r_{c}" for c in key]).pivot("col", cols).agg(F.avg("val")))
    filled = filled.select(*[F.col(f"r_{c}").alias(c) for c in key],
                           *[F.col(c).alias(f"_knn_{c}") for c in cols])
    means = base.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    # ``means`` is one row.
    out = (base.join(filled, key, "left").crossJoin(F.broadcast(means))
           .select(*key, *[F.coalesce(F.col(c), F.col(f"_knn_{c}"), F.col(f"_mean_{c}")).alias(c)
                           for c in cols]))
    return out

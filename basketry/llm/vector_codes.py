"""Vectors compressed to one short code per part (product quantisation) by a dual-tree Lloyd iteration.

Vectors are cut into equal parts, and every part position has a codebook of its own. Blocks of vectors keep a
tree over each part position: nodes are boxes with the sums of what they hold. The codebook's entries form a
tree as well. Both are walked together; the bounds between two boxes rule out entries that can't be nearest to
anything in a node. A node with one entry left is assigned whole, by its cached sums. What stays open in
the leaves is decided by exact distances. All numbers are integers, so results don't depend on how the rows are
dealt out, and a task that runs again gives the same sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from basketry.session import new_run_dir

SCALE = 4096
LARGEST = 1 << 26  # of a scaled component, so that squared distances fit in 64 bits
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_ROWS = 4096
LEAF_ROWS = 16
FAR = np.iinfo(np.int64).max


class Level(NamedTuple):
    """The nodes of one level of a tree: where their rows begin and the boxes around them."""

    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def level_starts(rows: int, leaf_rows: int) -> list[np.ndarray]:
    """First rows of the nodes of every level of a balanced tree."""
    depth = max(rows // leaf_rows, 1).bit_length()
    return [np.arange(1 << level) * rows >> level for level in range(depth)]


def boxes(points: np.ndarray, starts: np.ndarray) -> Level:
    return Level(starts, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
                 np.add.reduceat(points, starts))


def tree_order(points: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Rows in the order of a balanced tree that halves every node along its widest side."""
    order = np.arange(len(points))
    for starts in level_starts(len(points), leaf_rows)[:-1]:
        node = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(points)))
        _, low, high, _ = boxes(points[order], starts)
        side = np.argmax(high - low, axis=1)[node]
        order = order[np.lexsort((points[order, side], node))]
    return order


def parents(starts: np.ndarray, above: np.ndarray) -> np.ndarray:
    return np.searchsorted(above, starts, side="right") - 1


class EntryTree:
    """A tree over a codebook's entries, down to single entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order, levels = tree_order(entries, 1), level_starts(len(entries), 1)
        if len(levels[-1]) < len(entries):
            levels.append(np.arange(len(entries)))
        self.levels = [boxes(entries[self.order], starts) for starts in levels]


class Assignment(NamedTuple):
    """Whole nodes ``(first row, rows, entry)`` with their sums, and the rows decided one by one with their entries."""

    nodes: np.ndarray
    sums: np.ndarray
    rows: np.ndarray
    nearest: np.ndarray


def assign(points: np.ndarray, levels: list[Level], tree: EntryTree) -> Assignment:
    """The nearest entry of all ``points``, which stand in tree order; of equal distances the lower entry."""
    live, nodes, sums = np.ones((1, 1), bool), [], []
    last = len(tree.levels) - 1
    for depth in range(max(len(levels), last + 1)):
        own, other = levels[min(depth, len(levels) - 1)], tree.levels[min(depth, last)]
        if depth:
            before, above = levels[min(depth, len(levels)) - 1], tree.levels[min(depth - 1, last)]
            live = live[parents(own.starts, before.starts)][:, parents(other.starts, above.starts)]
        gap = np.maximum(own.low[:, None] - other.high, other.low - own.high[:, None]).clip(0)
        reach = np.maximum(own.high[:, None] - other.low, other.high - own.low[:, None])
        nearest_reach = np.where(live, (reach * reach).sum(2), FAR).min(1)
        live &= (gap * gap).sum(2) <= nearest_reach[:, None]
        if depth >= last:
            settled = np.flatnonzero(live.sum(1) == 1)
            rows = np.diff(own.starts, append=len(points))[settled]
            nodes.append(np.column_stack([own.starts[settled], rows, tree.order[live[settled].argmax(1)]]))
            sums.append(own.sums[settled])
            live[settled] = False
    leaves = np.repeat(live, np.diff(own.starts, append=len(points)), axis=0)
    rows = np.flatnonzero(leaves.any(1))
    open_entries = np.empty((len(rows), len(tree.entries)), bool)
    open_entries[:, tree.order] = leaves[rows]
    distances = np.where(open_entries, squared(points[rows, None], tree.entries), FAR)
    return Assignment(np.concatenate(nodes), np.concatenate(sums), rows, distances.argmin(1))


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    away = points - entries
    return np.einsum("...i,...i->...", away, away)


def cut_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Lists of equal length as ``(part, row, position)``; a length that ``parts`` doesn't divide is filled with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)
    width = -(-flat.shape[1] // parts)
    return np.pad(flat, ((0, 0), (0, width * parts - flat.shape[1]))).reshape(len(flat), parts, width).transpose(1, 0, 2)


def build_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: their rows, and for every part its points in tree order and its nodes."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            points = cut_parts(rows["vector"], parts)
            orders = np.stack([tree_order(part, LEAF_ROWS) for part in points])
            points = np.take_along_axis(points, orders[:, :, None], axis=1)
            nodes = [np.stack(boxes(part, x)[1:]) for part in points for x in level_starts(len(rows), LEAF_ROWS)]
            yield pa.RecordBatch.from_pydict({
                "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows["row"]),
                "orders": [orders.astype("<i4").tobytes()], "points": [points.astype("<i4").tobytes()],
                "nodes": [b"".join(x.astype("<i8").tobytes() for x in nodes)]})


class Block(NamedTuple):
    """The rows of a block, and per part the order of the tree, the points in it and the levels of nodes."""

    rows: pa.Array
    orders: np.ndarray
    points: np.ndarray
    levels: list[list[Level]]


def read_blocks(batch: pa.RecordBatch, parts: int) -> Iterator[Block]:
    for i in range(len(batch)):
        rows = batch["rows"][i].values
        orders = np.frombuffer(batch["orders"][i].as_py(), "<i4").reshape(parts, len(rows))
        points = np.frombuffer(batch["points"][i].as_py(), "<i4").astype(np.int64).reshape(parts, len(rows), -1)
        nodes, at, levels = np.frombuffer(batch["nodes"][i].as_py(), "<i8"), 0, []
        for _ in range(parts):
            levels.append([])
            for starts in level_starts(len(rows), LEAF_ROWS):
                size = 3 * len(starts) * points.shape[2]
                levels[-1].append(Level(starts, *nodes[at:at + size].reshape(3, len(starts), -1)))
                at += size
        yield Block(rows, orders, points, levels)


def codebook_sums(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``part``, ``entry``, ``position``, ``total`` and ``members``: what each entry's nearest parts add up to."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        totals, members = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, _, points, levels in read_blocks(batch, parts):
                for part in range(parts):
                    found = assign(points[part], levels[part], trees[part])
                    np.add.at(totals[part], found.nodes[:, 2], found.sums)
                    np.add.at(members[part], found.nodes[:, 2], found.nodes[:, 1])
                    np.add.at(totals[part], found.nearest, points[part][found.rows])
                    np.add.at(members[part], found.nearest, 1)
        part, entry, position = (x.ravel() for x in np.indices(totals.shape))
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "position": position.astype(np.int32),
                                          "total": totals.ravel(), "members": np.repeat(members.ravel(), width)})

    return (blocks.mapInArrow(add_up, "part int, entry int, position int, total long, members long")
            .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))


def codes(blocks: DataFrame, codebooks: np.ndarray, schema: StructType) -> DataFrame:
    """Each row's own columns with ``code`` (two hex digits per part) and ``error``."""
    parts = len(codebooks)

    def write_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        for batch in batches:
            for rows, orders, points, levels in read_blocks(batch, parts):
                code, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part in range(parts):
                    found = assign(points[part], levels[part], trees[part])
                    nearest = np.zeros(len(rows), np.int64)
                    nearest[found.rows] = found.nearest
                    for start, size, entry in found.nodes:
                        nearest[start:start + size] = entry
                    code[orders[part], part] = nearest
                    error[orders[part]] += squared(points[part], codebooks[part][nearest])
                digits = code.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()), pa.array(error)],
                    names=[*schema.names, "code", "error"])

    wanted = StructType([*schema.fields]).add("code", "string").add("error", "long")
    return blocks.mapInArrow(write_codes, wanted)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, out: str | None = None) -> DataFrame:
    """All other columns of ``vectors`` with ``code``, ``error`` (squared, summed over parts) and ``codebooks_sha256``.

    Columns of these three names are replaced.

    Codebooks start as the parts of the ``entries`` smallest keys. Vectors that are null or empty, hold a null or
    non-finite component, or differ in length from the vector with the smallest key are left out. Scaled components
    beyond 2**26 count as that. Repeated rows each get their code. A table without vectors gives no rows. Blocks and
    codes are written below ``out``, by default a new folder of the shared one.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits per part, so at most 256 entries")
    spark, base = vectors.sparkSession, out or new_run_dir(vectors.sparkSession, "vector_codes")
    own = [c for c in vectors.columns if c not in (vector, "code", "error", "codebooks_sha256")]
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    sound = vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    kept = sound.select(F.struct(*own).alias("row"), scaled.alias("vector"))
    first = kept.orderBy(f"row.{key}", "vector").limit(entries).collect()
    if not first:
        return vectors.limit(0).select(*own, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit("").alias("codebooks_sha256"))
    length = len(first[0]["vector"])
    first = [x["vector"] for x in first if len(x["vector"]) == length]
    codebooks = cut_parts(pa.array(first, pa.list_(pa.int64())), parts)
    kept = kept.where(F.size("vector") == length)
    layout = StructType().add("rows", ArrayType(kept.schema["row"].dataType))
    for name in ("orders", "points", "nodes"):
        layout = layout.add(name, "binary")
    kept.mapInArrow(lambda batches: build_blocks(batches, parts), layout).write.parquet(f"{base}/blocks")
    blocks = spark.read.parquet(f"{base}/blocks")
    for _ in range(rounds):
        codebooks = codebooks.copy()
        for x in codebook_sums(blocks, codebooks).where("members > 0").collect():
            codebooks[x.part, x.entry, x.position] = x.total // x.members
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes(blocks, codebooks, kept.schema["row"].dataType).write.parquet(f"{base}/codes")
    return spark.read.parquet(f"{base}/codes").withColumn("codebooks_sha256", F.lit(digest))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of all vectors that share a label."""
    coded = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")

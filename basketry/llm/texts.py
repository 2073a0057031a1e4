"""Texts as byte arrays: shared helpers of the operators that work on Arrow batches.

A batch column of strings is one buffer of UTF-8 bytes with offsets. Reading
that buffer with numpy handles every text of a batch in a few vector passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SLICE_BYTES = 2 << 20
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@F.arrow_udf(BinaryType())
def pack_text(texts: pa.Array) -> pa.Array:
    """Each text compressed, for joins that have to move whole texts; null counts as empty."""
    pack = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
    return pa.array([pack((text.as_py() or "").encode()) for text in texts], pa.binary())


def unpack_texts(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of packed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(text.as_py()) for text in column], pa.large_binary())


def text_buffers(column: pa.Array | pa.ChunkedArray,
                 slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, offsets)`` for runs of rows of about ``slice_bytes``.

    ``offsets`` has one entry more than the run has rows and starts at 0. Null
    texts count as empty. A text longer than a slice forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, content[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        row = last


def word_bounds(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of every word ``[^\\x20\\x09-\\x0D]+`` and the row of each word."""
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    inside = ~space[content]
    breaks = np.zeros(len(content) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(content) else inside
    after = np.concatenate([inside[1:], [False]]) if len(content) else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, rows

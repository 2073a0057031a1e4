"""Finding the places where texts may share a passage of a given length, without comparing all texts.

A text is a row of units (bytes or words). Every window of ``window`` units picks
one anchor: the run of ``gram`` units in it with the least hash. The choice depends on the
window's content alone, so equal windows pick equal anchors at equal places, and a
window whose anchor occurs once in the corpus is unique. Neighbouring windows
mostly share their anchor, so there are far fewer anchors than windows. What a
text has around an anchor that also occurs elsewhere is its context; equal
windows always meet among the contexts of one anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import pack_text, text_buffers, unpack_texts, word_bounds

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64)}
ANCHORS = "anchor long, key long, start int, size int"
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 21), np.uint64(base), np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Different values for different ``values``, with every bit depending on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A mixed 64-bit hash of every run of ``length`` values."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    inverse = powers(pow(_BASE, -1, 2**64), len(values) + 1)
    out = (total[length:] - total[:-length]) * inverse[: len(values) + 1 - length]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def byte_units(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _VALUES[content], offsets


def word_units(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the offsets of the rows in words.

    Words are read in blocks of eight bytes, each mixed with its place in the word, so a long word of
    few different characters is told from another one like it.
    """
    starts, ends, rows = word_bounds(content, offsets)
    sizes = ends - starts
    blocks = (sizes + 7) // 8
    first = np.cumsum(blocks) - blocks
    place = np.arange(blocks.sum()) - np.repeat(first, blocks)
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(content) + 1,), "<u8", padded, strides=(1,))[np.repeat(starts, blocks) + 8 * place]
    unused = np.maximum(8 * (place + 1) - np.repeat(sizes, blocks), 0).astype(np.uint64)
    eights = (eights << (np.uint64(8) * unused)) + (place + 1).astype(np.uint64) * np.uint64(_BASE)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(eights))])
    return mix(total[first + blocks] - total[first] + sizes.astype(np.uint64)), np.searchsorted(rows, np.arange(len(offsets)))


def find_anchors(values: np.ndarray, offsets: np.ndarray, window: int,
                 gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window, number of windows and hash of every anchor, windows counted from the row's start."""
    if len(values) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),)
    hashes = run_hashes(values, gram)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = np.flatnonzero(owner[: len(least)] == owner[window - 1:])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),)
    chosen = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    rows = owner[windows]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(rows) != 0)]))
    size = np.diff(np.append(first, len(windows)))
    return rows[first], windows[first] - offsets[rows[first]], size, hashes[chosen[first]].view(np.int64)


def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by all columns, the different ones whose anchor occurs in another row as well."""
    names, held, sent = ["anchor", "key", "start", "size"], None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(name)) for name in names]
        if held is not None:
            columns = [np.concatenate([[h], c]) for h, c in zip(held, columns)]
        change = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
        new = np.concatenate([[True], change])
        columns = [c[new] for c in columns]
        alike = columns[0][1:] == columns[0][:-1]
        repeated = np.concatenate([[sent], alike]) | np.concatenate([alike, [False]])
        last = bool(repeated[-1])
        if sent:
            repeated[0] = False
        held, sent = [c[-1] for c in columns], last
        yield pa.RecordBatch.from_arrays([pa.array(c[repeated].astype(np.int64 if i < 2 else np.int32))
                                          for i, c in enumerate(columns)], names=names)


def text_key(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def shared_contexts(docs: DataFrame, owners: DataFrame, units: Units, window: int, gram: int,
                    in_bytes: bool) -> DataFrame:
    """Contexts of the anchors that occur more than once, sorted so that those of an anchor follow each other.

    ``docs`` has doc_id, text and key; ``owners`` has one row per key with the id of the
    row that stands for it. A context holds the text's bytes, or 32 bits of each word's hash, for
    ``size`` windows from window ``start``. All contexts of an anchor agree in 64 bits of its own hash,
    so windows that differ in one word are taken for equal once in 2**32 cases, in more words never.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("key"))
            for row, content, offsets in text_buffers(batch.column("text")):
                rows, start, size, anchor = find_anchors(*units(content, offsets), window, gram)
                yield pa.RecordBatch.from_pydict({"anchor": anchor, "key": keys[row + rows], "start": start.astype(np.int32),
                                                  "size": size.astype(np.int32)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            for row, content, offsets in text_buffers(unpack_texts(batch.column("packed"))):
                own = places.slice(row, len(offsets) - 1)
                counts = np.diff(np.asarray(own.offsets))
                anchor, start, size = (np.asarray(own.flatten().field(i)) for i in range(3))
                rows = np.repeat(np.arange(len(counts)), counts)
                source, bounds = (content, offsets) if in_bytes else units(content, offsets)
                if not in_bytes:
                    source = (source >> np.uint64(32)).astype(np.uint32)
                begin = bounds[rows] + start
                lengths = size + window - 1
                ends = np.cumsum(lengths)
                index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - lengths), lengths)
                data = source[index].tobytes()
                limits = np.concatenate([[0], ends]).astype(np.int32) * source.itemsize
                context = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(limits), pa.py_buffer(data)])
                take = lambda name: np.asarray(batch.column(name))[row + rows]
                yield pa.RecordBatch.from_pydict({"anchor": anchor, "owner": take("owner"), "key": take("key"), "start": start,
                                                  "size": size, "context": context})

    order = ["anchor", "key", "start"]
    places = (docs.select("key", "text").mapInArrow(emit, ANCHORS).repartition("anchor").sortWithinPartitions(*order)
              .mapInArrow(keep_repeated, ANCHORS)
              .groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("places")))
    wanted = places.join(owners.select("key", "owner"), "key")
    return (docs.select(F.col("doc_id").alias("_id"), "key", pack_text("text").alias("packed")).join(wanted, "key").where(F.col("_id").eqNullSafe(F.col("owner")))
            .select("key", F.coalesce("owner", F.lit(2**63 - 1)).cast("long").alias("owner"), "packed", "places")
            .mapInArrow(cut, "anchor long, owner long, key long, start int, size int, context binary")
            .repartition("anchor").sortWithinPartitions("anchor", "owner", "key", "start"))


def anchor_groups(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.Table]:
    """Tables of about ``least_bytes`` that hold all contexts of each of their anchors."""
    held, size = [], 0
    steps = ((batch, max(1, batch.num_rows * least_bytes // max(1, batch.nbytes))) for batch in batches if batch.num_rows)
    for batch in (whole.slice(at, step) for whole, step in steps for at in range(0, whole.num_rows, step)):
        held.append(batch)
        size += batch.nbytes
        anchors = np.asarray(batch.column("anchor"))
        if size >= least_bytes and anchors[0] != anchors[-1]:
            last = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
            held = [batch.slice(last)]
            size = held[0].nbytes
    if held:
        yield pa.Table.from_batches(held)


def covered_runs(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of units covered by windows at the sorted ``starts``, as starts and ends."""
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(starts[1:] > starts[:-1] + window)
    return starts[np.concatenate([[0], gaps + 1])], starts[np.append(gaps, len(starts) - 1)] + window

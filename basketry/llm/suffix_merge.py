"""Removal of long repeated byte strings by merging Burrows-Wheeler transforms.

Text that may repeat is brought together by its anchors (see ``passages``). Within a task
the contexts are dealt into shards, and each shard's suffixes are sorted on their own. The
shards' Burrows-Wheeler transforms are then merged: starting from one shard after the
other, each round reads the transforms in the present interleave and refines it by eight more
bytes of context, until nothing changes or the window's length is reached. No suffix is sorted again.
Neighbours in the merged order share the longest common prefixes, so a window
repeats exactly if a neighbour shares all its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.passages import anchor_groups, byte_units, covered_runs, shared_contexts, text_key
from basketry.llm.texts import pack_text, read_documents, unpack_texts

WINDOW, GRAM = 200, 48
SHARDS, TASK_BYTES = 4, 1 << 20


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """At each place of the ring ``text`` the next eight bytes as one number."""
    ring = np.concatenate([text, np.resize(text, 8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | ring[i:i + len(text)]
    return out


def suffix_order(rank: np.ndarray, ranks: int, depth: int) -> np.ndarray:
    """Places of a ring in the order of the ``depth`` bytes, or more, that follow.

    ``rank``, below ``ranks``, orders the places by their next eight bytes.
    """
    span = 8
    while True:
        pair = rank * max(ranks, len(rank)) + np.roll(rank, -span)
        span *= 2
        if span >= depth:
            return np.argsort(pair)
        _, rank = np.unique(pair, return_inverse=True)


def merge_transforms(transforms: list[np.ndarray], depth: int) -> np.ndarray:
    """The interleave of sorted shards: at each place of the merged order, the shard it comes from.

    A transform holds, in the shard's suffix order, the rank of the eight bytes before each suffix. Ranks are
    sorted by their lower and then their upper 16 bits, which takes linear time.
    """
    merged = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    symbols = np.concatenate(transforms)
    low, high = symbols.astype(np.uint16), (symbols >> 16).astype(np.uint16)
    read_low, read_high = np.empty_like(low), np.empty_like(high)
    for _ in range(-(-depth // 8) if len(transforms) > 1 else 0):
        places = np.argsort(merged, kind="stable")
        read_low[places], read_high[places] = low, high
        order = np.argsort(read_low, kind="stable")
        refined = merged[order[np.argsort(read_high[order], kind="stable")]]
        if np.array_equal(refined, merged):
            break
        merged = refined
    return merged


def repeated_windows(contexts: list[bytes], sizes: np.ndarray, window: int = WINDOW, shards: int = SHARDS) -> list[np.ndarray]:
    """Per context, for each of its first ``size`` windows, whether it also starts at another place of the contexts."""
    parts = [range(i, len(contexts), shards) for i in range(min(shards, len(contexts)))]
    texts = [np.frombuffer(b"".join(contexts[i] for i in part), np.uint8) for part in parts]
    values, ranks = np.unique(np.concatenate([eight_bytes(text) for text in texts]), return_inverse=True)
    orders, transforms, begins = [], [], np.zeros(len(contexts), np.int64)
    base = 0
    for part, text in zip(parts, texts):
        lengths = [len(contexts[i]) for i in part]
        begins[list(part)] = base + np.cumsum(lengths) - lengths
        rank = ranks[base:base + len(text)]
        order = suffix_order(rank, len(values), window)
        transforms.append(np.roll(rank, 8)[order])
        orders.append(order + base)
        base += len(text)
    merged = merge_transforms(transforms, window)
    order = np.empty(base, np.int64)
    order[np.argsort(merged, kind="stable")] = np.concatenate(orders)
    lengths = sizes.astype(np.int64)
    index = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    is_window = np.zeros(base, bool)
    is_window[index] = True
    order = order[is_window[order]]
    ahead = eight_bytes(np.concatenate([*texts, np.zeros(window, np.uint8)]))
    same = np.ones(len(order) - 1, bool)
    for step in [*range(0, window - 7, 8), window - 8]:
        same[same] = ahead[order[1:][same] + step] == ahead[order[:-1][same] + step]
    repeated = np.zeros(base, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return np.split(repeated[index], np.cumsum(lengths)[:-1])


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of bytes, per text key, that are covered by repeated windows."""
    for table in anchor_groups(batches, TASK_BYTES):
        digests = [hashlib.blake2b(x, digest_size=16).digest() for x in table["context"].to_pylist()]
        _, first, inverse, counts = np.unique(np.frombuffer(b"".join(digests), "V16").view("i8,i8"),
                                              return_index=True, return_inverse=True, return_counts=True)
        sizes, anchors = np.asarray(table["size"]), np.asarray(table["anchor"])[first]
        # A context found twice repeats in full. Merging has to settle those found once, beside all others of their anchor.
        open_anchors, present = np.unique(anchors[counts == 1]), np.unique(anchors, return_counts=True)
        merged = np.flatnonzero(np.isin(anchors, open_anchors) & np.isin(anchors, present[0][present[1] > 1]))
        found = {}
        if len(merged):
            chosen = first[merged]
            found = dict(zip(merged.tolist(), repeated_windows(table["context"].take(chosen).to_pylist(), sizes[chosen])))
        keys, starts = np.asarray(table["key"]), np.asarray(table["start"])
        whole = counts[inverse] > 1
        runs = [(keys[whole], starts[whole], starts[whole] + sizes[whole] - 1 + WINDOW)]
        for which, repeated in found.items():
            if counts[which] == 1 and repeated.any():
                row = first[which]
                begin, end = covered_runs(np.flatnonzero(repeated) + starts[row], WINDOW)
                runs.append((np.full(len(begin), keys[row]), begin, end))
        key, begin, end = (np.concatenate(column) for column in zip(*runs))
        if len(key):
            yield pa.RecordBatch.from_pydict({"key": key, "begin": begin.astype(np.int32), "end": end.astype(np.int32)})


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching ``begin`` to ``end`` spans joined, in order."""
    out: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    Removes each byte covered by a string of 200 bytes that also starts anywhere else,
    in the same document or another. Null texts count as empty; texts below 200 bytes stay
    whole. Texts that several rows share go in full from 200 bytes on.
    """
    rows = docs.select("doc_id", "text").withColumn("key", text_key())
    owners = rows.groupBy("key").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("copies"))
    contexts = shared_contexts(rows, owners, byte_units, WINDOW, GRAM, in_bytes=True)
    spans = (contexts.mapInArrow(find_repeats, "key long, begin int, end int")
             .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    decisions = owners.join(spans, "key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, copies, found in zip(unpack_texts(batch.column("packed")), batch.column("copies"), batch.column("spans")):
                content = text.as_py()
                whole = copies.as_py() > 1 and len(content) >= WINDOW
                runs = [(0, len(content))] if whole else merge_spans(found.as_py() or [])
                edges = [0, *(x for run in runs for x in run), len(content)]
                kept = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
                for name, value in zip(out, (len(content), len(content) - len(kept), len(runs), kept)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})

    return (rows.select("doc_id", "key", pack_text("text").alias("packed")).join(decisions, "key")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "packed", "copies", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Bytes of every document that no other place of the corpus repeats."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

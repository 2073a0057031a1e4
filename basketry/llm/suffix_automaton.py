"""Removal of word passages that an earlier document has, by suffix automata.

Reference text is split into shards by the anchors of its passages (see ``passages``),
and each shard's automaton is built where the documents with the same anchors are
streamed, instead of being sent to all tasks: a passage can only match in
that shard. Contexts pass in the order of their documents' ids. Each one is first read through the
automaton of all earlier ones; the matching statistic at a word is the length of the
longest match that ends there. Then it is added. Windows where the statistic reaches
the threshold are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.passages import anchor_groups, covered_runs, shared_contexts, text_key, word_units
from basketry.llm.suffix_merge import merge_spans
from basketry.llm.texts import pack_text, read_documents, text_buffers, unpack_texts, word_bounds

WINDOW, GRAM = 13, 4
SHARD_BYTES = 8 << 20


class SuffixAutomaton:
    """The substrings of all sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _clone(self, state: int, symbol: int, target: int) -> int:
        copy = len(self.steps)
        self.steps.append(self.steps[target].copy())
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last, steps, link, length = 0, self.steps, self.link, self.length
        for symbol in sequence:
            target = steps[last].get(symbol)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._clone(last, symbol, target)
                continue
            new, state = len(steps), last
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0 and symbol not in steps[state]:
                steps[state][symbol] = new
                state = link[state]
            if state >= 0:
                target = steps[state][symbol]
                link[new] = target if length[target] == length[state] + 1 else self._clone(state, symbol, target)
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """Per symbol, the length of the longest known substring that ends there."""
        out, state, size, steps, link, length = [], 0, 0, self.steps, self.link, self.length
        for symbol in sequence:
            while state and symbol not in steps[state]:
                state = link[state]
                size = length[state]
            if symbol in steps[state]:
                state = steps[state][symbol]
                size += 1
            else:
                size = 0
            out.append(size)
        return out


def find_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words, per text key, covered by windows that a text with a smaller owner has as well."""
    for table in anchor_groups(batches, SHARD_BYTES):
        columns = [table[name].to_pylist() for name in ("anchor", "owner", "key", "start", "context")]
        keys, begins, ends = [], [], []
        for _, group in groupby(zip(*columns), key=lambda row: row[0]):
            automaton, known = SuffixAutomaton(), set()
            for _, own in groupby(group, key=lambda row: row[1]):
                own = list(own)
                for _, _, key, start, context in own:
                    if not known:
                        break
                    n = len(context) // 4
                    if context in known:
                        places = np.arange(n - WINDOW + 1)
                    else:
                        statistic = automaton.matches(np.frombuffer(context, np.uint32).tolist())
                        places = np.flatnonzero(np.array(statistic) >= WINDOW) - WINDOW + 1
                    if len(places):
                        a, b = covered_runs(places + start, WINDOW)
                        keys += [key] * len(a)
                        begins += a.tolist()
                        ends += b.tolist()
                for *_, context in own:
                    if context not in known:
                        known.add(context)
                        automaton.add(np.frombuffer(context, np.uint32).tolist())
        if keys:
            yield pa.RecordBatch.from_pydict({"key": np.array(keys, np.int64), "begin": np.array(begins, np.int32),
                                              "end": np.array(ends, np.int32)})


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and ``kept``, the remaining words joined by spaces.

    Removes each word covered by 13 consecutive words that also stand in a document with
    a smaller id. Null texts have no words; null ids come after all others. Rows that
    repeat an id don't remove each other's words.
    """
    rows = docs.select("doc_id", "text").withColumn("key", text_key())
    owners = rows.groupBy("key").agg(F.min("doc_id").alias("owner"))
    contexts = shared_contexts(rows, owners, word_units, WINDOW, GRAM, in_bytes=False)
    spans = (contexts.mapInArrow(find_earlier, "key long, begin int, end int")
             .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    decisions = owners.join(spans, "key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            late, spans = batch.column("late").to_pylist(), batch.column("spans")
            counts, removed, kept = [], [], []
            for row, content, offsets in text_buffers(unpack_texts(batch.column("packed"))):
                starts, ends, rows = word_bounds(content, offsets)
                bounds, data = np.searchsorted(rows, np.arange(len(offsets))), content.tobytes()
                for i in range(len(offsets) - 1):
                    first, last = int(bounds[i]), int(bounds[i + 1])
                    stays = np.ones(last - first, bool)
                    if late[row + i] and last - first >= WINDOW:
                        stays[:] = False
                    for a, b in merge_spans(spans[row + i].as_py() or []):
                        stays[a:b] = False
                    own = np.flatnonzero(stays) + first
                    counts.append(last - first)
                    removed.append(last - first - len(own))
                    kept.append(b" ".join([data[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": counts, "n_removed": removed,
                                              "kept": pa.array(kept, pa.string())})

    late = F.coalesce(F.col("doc_id") > F.col("owner"), F.col("doc_id").isNull() & F.col("owner").isNotNull())
    return (rows.select("doc_id", "key", pack_text("text").alias("packed")).join(decisions, "key")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "packed", late.alias("late"), "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_earlier_passages(spark, data_dir: str) -> DataFrame:
    """Words of every document that no document with a smaller id has in the same passage."""
    return remove_earlier_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Vector codes against an iteration that compares every vector with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from basketry.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    points = np.array([[math.floor(4096 * x) for x in vectors[i]] for i in ids])
    points = np.pad(points, ((0, 0), (0, -points.shape[1] % parts))).reshape(len(ids), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def away():
        return ((points[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(rounds):
        nearest = away().argmin(2)
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = points[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    code = ["".join(f"{x:02x}" for x in row) for row in away().argmin(2)]
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return dict(zip(ids, zip(code, away().min(2).sum(1).tolist()))), digest


@pytest.mark.parametrize("count, length, entries", [(700, 24, 16), (9, 24, 16), (400, 21, 5), (300, 8, 1)])
def test_codes_equal_those_of_comparing_all(spark, monkeypatch, count, length, entries):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(6, length))
    rows = [(i, (centres[i % 6] + rng.normal(size=length) * (0, 0.01, 0.5)[i % 3]).astype(np.float32).tolist()) for i in range(count)]
    rows += [(count + i, rows[1][1]) for i in range(count // 2)]  # a third of all rows are one vector
    bad = [(-1, None), (-2, [None] * length), (-3, [math.nan] * length), (-4, [math.inf] * length), (-5, []), (9999, [1.0])]
    table = spark.createDataFrame([(i, x, i % 3 or None, "old") for i, x in rows + bad], SCHEMA).repartition(3)
    expected, digest = plain_codes(dict(rows), 8, entries, 4)
    found = vector_codes.compress_vectors(table, entries=entries, rounds=4).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert len(found) == len(rows) and {r.codebooks_sha256 for r in found} == {digest}


def test_most_nodes_of_separate_clusters_are_assigned_whole():
    rng = np.random.default_rng(1)
    centres = rng.integers(-10**6, 10**6, (16, 8))
    points = centres[rng.integers(0, 16, 4000)] + rng.integers(-50, 50, (4000, 8))
    points = points[vector_codes.tree_order(points, 16)]
    levels = [vector_codes.boxes(points, x) for x in vector_codes.level_starts(len(points), 16)]
    found = vector_codes.assign(points, levels, vector_codes.EntryTree(centres))
    assert found.nodes[:, 1].sum() + len(found.rows) == len(points) and len(found.rows) < len(points) / 4


def test_no_vectors(spark):
    none = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 2, None)], SCHEMA))
    assert none.isEmpty() and none.columns == ["vec_id", "label", "code", "error", "codebooks_sha256"]

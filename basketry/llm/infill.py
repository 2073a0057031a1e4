"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A document is a piece table: descriptors ``(buffer, start, stop)`` over two buffers that never
change, its text and the sentinels. Cutting splits a descriptor, arranging permutes them with
sentinels between, and the inverse permutation gives the text back. Texts are only
joined where a caller needs them; digests read the pieces one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.texts import read_documents

SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
PARTS = ("prefix", "middle", "suffix")  # in the order of the text
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN_PERCENT = 10
SPM_PERCENT = 20
TEXT, MARKS = 0, 1
RESULT = StructType().add("content", "string").add("sha256", "string")


class PieceTable(NamedTuple):
    """A text as a sequence of pieces of immutable buffers."""

    buffers: tuple[str, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls((text, "".join(SENTINELS.values())), ((TEXT, 0, len(text)),))

    def cut(self, *places: int) -> PieceTable:
        """Split the one piece of a whole text at ascending ``places``."""
        (buffer, start, stop), = self.pieces
        bounds = (start, *places, stop)
        return self._replace(pieces=tuple((buffer, a, b) for a, b in zip(bounds, bounds[1:])))

    def arrange(self, order: tuple[int, ...]) -> PieceTable:
        return self._replace(pieces=tuple(self.pieces[i] for i in order))

    def mark(self, names: tuple[str, ...]) -> PieceTable:
        """Put the sentinel of each part before its piece."""
        marks = [self.buffers[MARKS].index(SENTINELS[name]) for name in names]
        return self._replace(pieces=tuple(
            piece for at, own in zip(marks, self.pieces) for piece in ((MARKS, at, at + len(SENTINELS["prefix"])), own)))

    def parts(self) -> Iterator[str]:
        return (self.buffers[buffer][start:stop] for buffer, start, stop in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part.encode())
        return digest.hexdigest()


def arrange_text(text: str, form: str, first: int, second: int) -> PieceTable:
    """``text`` cut at two places and arranged as ``form`` says; a plain text stays as it is."""
    table = PieceTable.of(text)
    if form not in FORMS:
        return table
    names = FORMS[form]
    return table.cut(first, second).arrange(tuple(PARTS.index(name) for name in names)).mark(names)


def restore_text(output: str, form: str) -> PieceTable:
    """The text that ``output`` was made of. It holds each sentinel once, since texts that hold one stay plain."""
    table = PieceTable.of(output)
    if form not in FORMS:
        return table
    names, width = FORMS[form], len(SENTINELS["prefix"])
    places = [output.index(SENTINELS[name]) for name in names]
    pieces = table.cut(*(x for at in places for x in (at, at + width)))
    return pieces.arrange(tuple(2 * names.index(name) + 2 for name in PARTS))


def joined(tables: list[PieceTable]) -> pa.Array:
    return pa.array([{"content": "".join(x.parts()), "sha256": x.sha256()} for x in tables],
                    pa.struct([("content", pa.string()), ("sha256", pa.string())]))


@F.arrow_udf(RESULT)
def arranged(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    return joined([arrange_text(*row) for row in zip(*(x.to_pylist() for x in (text, form, first, second)))])


@F.arrow_udf(RESULT)
def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """Column: the text that an output of a form was made of, and its digest."""
    return joined([restore_text(*row) for row in zip(output.to_pylist(), form.to_pylist())])


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infill_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Each row's key with ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and its digest.

    The two cuts and the form (``plain``, ``psm`` or ``spm``) follow from the key, so a rerun gives the same
    output; rows with equal keys draw alike, rows without a key as if it were empty text. Null texts count as empty.
    Empty texts and texts that already hold a sentinel stay plain. Other columns are left out.
    """
    one, two, plain, order = draws(F.col(key), seed)
    content = F.coalesce(F.col(text), F.lit(""))
    length = F.char_length(content).cast("long")
    stays = (length == 0) | content.rlike("|".join(SENTINELS.values())) | (plain % 100 >= 100 - PLAIN_PERCENT)
    cuts = docs.select(F.col(key), content.alias("_content"), length.alias("n"),
                       F.when(stays, "plain").when(order % 100 < SPM_PERCENT, "spm").otherwise("psm").alias("form"),
                       F.least(one % (length + 1), two % (length + 1)).alias("_first"),
                       F.greatest(one % (length + 1), two % (length + 1)).alias("_second"))
    cut = F.col("form") != "plain"
    return (cuts.withColumn("_output", arranged("_content", "form", "_first", "_second"))
            .select(key, "n", "form", F.when(cut, F.col("_first")).alias("prefix_chars"),
                    F.when(cut, F.col("_second") - F.col("_first")).alias("middle_chars"),
                    F.col("_output.content").alias("output"), F.col("_output.sha256").alias("output_sha256")))


def infill_digests(spark, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's output, and of the text restored from that output."""
    return infill_documents(read_documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        restored("output", "form")["sha256"].alias("restored_sha256"))

"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into chunks that overlap. Chunks are pre-tokenised on their own,
in parallel over all tasks. Two neighbours stitch at the first position of
their overlap where both have a pre-token boundary: a pre-token depends only
on what follows it, so from there on both agree with the split of the
whole text. The pieces between stitches are then encoded separately and their ids
concatenated. Where neighbours share no boundary (a long run of one kind of
character), they stay one piece. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import read_documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
LOOK_AHEAD = 3


@lru_cache(maxsize=2)
def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: per line a token in base64 and its rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def read_ranks(spark, path: str) -> bytes:
    """Content of a rank file, local to the session's driver or in any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def boundaries(chunk: str, start: int, last: bool) -> list[int]:
    """Positions in the text where pre-tokens of ``chunk``, which begins at ``start``, begin.

    A pre-token that the cut at the chunk's end may have changed ends the list.
    """
    out = []
    for match in regex.finditer(SPLIT_PATTERN, chunk):
        out.append(start + match.start())
        if not last and max(match.end() + 1, match.start() + LOOK_AHEAD) > len(chunk):
            break
    return out


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "ids",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``out``: the token ids (array of int) of each whole text; null and empty texts have none.

    Texts of one chunk need no stitching and are encoded where they are read.
    Only chunks of longer texts are dealt out, keyed by the text's digest, so repeated
    rows share one encoding.
    """
    if overlap_chars * 2 > chunk_chars:
        raise ValueError("chunks must be at least twice as long as their overlap")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(shared.value)
        found = [encoding.encode_to_numpy(x.as_py() or "", disallowed_special=()).astype(np.int32) for x in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    @F.arrow_udf("array<long>")
    def starts(chunks: pa.Array, at: pa.Array, last: pa.Array) -> pa.Array:
        found = []
        for chunk, start, final in zip(chunks.to_pylist(), at.to_pylist(), last.to_pylist(), strict=True):
            every = boundaries(chunk, start, final)
            found.append([x for x in every if x < start + overlap_chars or x >= start + chunk_chars])
        return pa.array(found, pa.list_(pa.int64()))

    content, digest = F.coalesce(F.col(text), F.lit("")), F.sha2(F.col(text), 256)
    is_long = F.char_length(content) > chunk_chars + overlap_chars
    short = docs.where(~is_long).withColumn(out, encode(F.col(text)))
    chunk = (docs.where(is_long).select(digest.alias("_text"), F.col(text).alias("_content")).dropDuplicates(["_text"])
             .withColumn("_at", F.explode(F.sequence(F.lit(0), F.char_length("_content") - 1, F.lit(chunk_chars))))
             .select("_text", F.col("_at").cast("long").alias("_at"),
                     F.expr(f"substring(_content, _at + 1, {chunk_chars + overlap_chars})").alias("_chunk"),
                     (F.col("_at") + chunk_chars >= F.char_length("_content")).alias("_last"))
             .repartition("_text", "_at").withColumn("_starts", starts("_chunk", "_at", "_last")))
    order = Window.partitionBy("_text").orderBy("_at")
    stitched = (chunk
                .withColumn("_cut", F.array_min(F.array_intersect(F.lag("_starts").over(order), F.expr(
                    f"filter(_starts, x -> x < _at + {overlap_chars})"))))
                .withColumn("_cut", F.when(F.col("_at") == 0, F.lit(0)).otherwise(F.col("_cut")))
                .withColumn("_piece", F.max("_cut").over(order))
                .withColumn("_end", F.min("_cut").over(order.rowsBetween(1, Window.unboundedFollowing))))
    pieces = (stitched.groupBy("_text", "_piece").agg(
        F.array_sort(F.collect_list(F.struct("_at", "_chunk"))).alias("_parts"), F.max("_end").alias("_end"),
        F.min("_end").alias("_first_end"))
        .withColumn("_whole", F.expr(f"""concat(
            array_join(transform(slice(_parts, 1, size(_parts) - 1), x -> left(x._chunk, {chunk_chars})), ''),
            element_at(_parts, -1)._chunk)"""))
        .withColumn("_skip", F.col("_piece") - F.col("_parts")[0]["_at"])
        .withColumn("_whole", F.expr("""substring(_whole, cast(_skip AS int) + 1,
            cast(coalesce(_first_end - _piece, char_length(_whole)) AS int))""")))
    encoded = (pieces.select("_text", "_piece", encode("_whole").alias("_ids"))
               .groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("_piece", "_ids"))).alias("_all"))
               .select("_text", F.flatten(F.col("_all._ids")).alias(out)))
    long = (docs.where(is_long).withColumn("_text", digest).join(encoded, "_text").select(*docs.columns, out))
    return short.unionByName(long)


def decode_ids(ids: str | Column, ranks: bytes, spark) -> Column:
    """Column: the bytes of the tokens ``ids``, concatenated. Bytes of one character may lie in two tokens."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        encoding = load_encoding(shared.value)
        column = column.fill_null([])
        flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return pa.array([encoding.decode_bytes(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again and give digests of both, one row per row of ``docs``."""
    spark = docs.sparkSession
    ranks = read_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    ids = encode_texts(docs.select("doc_id", "text"), ranks)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", ranks, spark), 256).alias("decoded_sha256"))


def document_token_ids(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    return encode_and_decode(read_documents(spark, data_dir))

"""Sharding by k-d tree: documents with similar metadata share a shard, and shards have equal bytes.

A node of the tree holds documents and a number of shards. It is split along
the metadata dimension that is widest in it, at the weighted median of bytes (or the
quantile that fits an odd number of shards), until every leaf is one shard of
the target size. All nodes of a level split in one pass: a distributed running
total of bytes in the order of the chosen dimension shows on which side a document falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import read_documents
from basketry.operators.ordering import rank_within_group, running_total
from basketry.session import new_run_dir

DIMENSIONS = ("by_lang", "by_source", "by_size")
ROW_BYTES = 8


def metadata(docs: DataFrame) -> DataFrame:
    """Per row its size, checksum and position, from 0 to 1, along each dimension; nulls count as empty."""
    place = lambda name: F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) / F.lit(2.0**32)
    content = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(content) + ROW_BYTES).cast("long")
    return docs.select("doc_id", size.alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
                       place("lang").alias("by_lang"), place("source").alias("by_source"),
                       (F.log2(size) / 40).alias("by_size"))


def split_level(rows: DataFrame) -> DataFrame:
    """Split every node of more than one shard; ``first`` is a node's first shard and ``shards`` their number."""
    spans = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(i).alias("dimension")) for i, d in enumerate(DIMENSIONS)]
    nodes = rows.groupBy("first", "shards").agg(F.greatest(*spans)["dimension"].alias("_dim"), F.sum("size").alias("_bytes"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("_before", F.coalesce(F.sum("_bytes").over(before), F.lit(0)))
    # One row per node: as many as there are shards at most.
    joined = rows.join(F.broadcast(nodes), ["first", "shards"]).withColumn(
        "_at", F.element_at(F.array(*DIMENSIONS), F.col("_dim") + 1))
    total = running_total(joined, ["first", "_at", "doc_id", "text_crc32", "size"], ["size"])
    left = F.floor(F.col("shards") / 2)
    goes_left = (F.col("size_cum") - F.col("_before") - F.col("size") / 2) * F.col("shards") <= F.col("_bytes") * left
    return (total.withColumn("_left", (F.col("shards") > 1) & goes_left)
            .withColumn("first", F.when(F.col("_left") | (F.col("shards") == 1), F.col("first")).otherwise(F.col("first") + left))
            .withColumn("shards", F.when(F.col("shards") == 1, 1).when(F.col("_left"), left).otherwise(F.col("shards") - left))
            .select("doc_id", "size", "text_crc32", *DIMENSIONS, F.col("first").cast("long"), F.col("shards").cast("long")))


def shard_by_metadata(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    Sizes of the shards are as equal as whole documents allow. ``slot`` numbers a
    shard's rows from 0 in the order of their ids. More shards mean a new tree, so ``grown_shard`` is null.
    """
    path = f"{new_run_dir(docs.sparkSession, 'shards')}/metadata"
    metadata(docs).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).withColumns(
        {"first": F.lit(0).cast("long"), "shards": F.lit(shards).cast("long")})
    for _ in range((shards - 1).bit_length()):
        rows = split_level(rows)
    placed = rows.select("doc_id", "size", "text_crc32", F.col("first").cast("int").alias("shard"))
    return rank_within_group(placed, ["shard"], "doc_id", ["text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards of equal bytes."""
    return shard_by_metadata(read_documents(spark, data_dir))

"""Exact duplicate removal with an extendible-hash index on shared files.

Texts count as equal when they are the same after white space is removed. The
hash of that form is the index key. A directory over the leading bits of the keys
doubles wherever a bucket holds more keys than its capacity: a bucket at depth d
splits into two at depth d + 1. Each bucket is then one key range with one
owner task, which chains the different texts that share a key and tells them
apart by their bytes. Only texts whose key occurs again travel there: a bitmap of those
keys, sent to every task, holds back nearly all others. Copies are merged into counts before
any shuffle, so a text that makes up a third of all rows weighs as much in its bucket as any other.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import read_documents
from basketry.session import new_run_dir

BUCKET_KEYS = 1 << 16
#: Most bits of the bitmap of repeated keys (32 MB). A fuller bitmap lets more texts pass and changes no result.
BITMAP_BITS = 1 << 28


def normalised(text: str = "text") -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def index_entries(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its id, length, digest and 64-bit index key, without the text."""
    return (docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        normalised().alias("_plain"))
            .select("doc_id", "n_chars", F.sha2("_plain", 256).alias("text_sha256"), F.xxhash64("_plain").alias("key")))


def build_directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Buckets ``(depth, prefix)`` of the distinct ``keys``: every split of an overfull bucket, carried to its end.

    Counts at all depths come from one pass over the finest prefixes. A bucket
    exists where it fits its capacity and its parent does not; 8 halvings more than even keys need are looked at.
    """
    finest = min(40, max(0, ceil(log2(max(keys.count(), 1) / capacity))) + 8)
    leaves = keys.groupBy(prefix(finest).alias("leaf")).agg(F.count(F.lit(1)).alias("n"))
    nodes = (leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(finest))))
             .groupBy("depth", F.expr(f"shiftright(leaf, {finest} - depth)").alias("prefix")).agg(F.sum("n").alias("n")))
    parents = nodes.where(F.col("n") > capacity).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("_above"))
    fits = (F.col("n") <= capacity) | (F.col("depth") == finest)
    below = nodes.withColumn("_above", F.shiftright("prefix", 1)).join(parents, ["depth", "_above"], "left_semi")
    return below.unionByName(nodes.where("depth = 0").withColumn("_above", F.lit(0).cast("long"))).where(fits).select("depth", "prefix", "n")


def prefix(depth: int, key: str = "key") -> Column:
    """The leading ``depth`` bits of the key; none is 0."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def mark_keys(rows: DataFrame, shared: DataFrame, most_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``rows`` with a column ``marked``: true where the key is in ``shared`` and for about one in sixteen others.

    Every shared key sets one bit, in pieces of 4 KB. No row moves for this.
    """
    bits = min(most_bits, 1 << max(15, (16 * shared.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    piece, inside = F.shiftright(place, 15), place.bitwiseAND(F.lit(32767))
    pieces = shared.groupBy(piece.alias("_piece")).agg(F.bitmap_construct_agg(inside).alias("_bits"))
    octet = F.conv(F.hex(F.substring("_bits", (F.shiftright(inside, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(octet, inside.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(pieces), piece == F.col("_piece"), "left").select(*rows.columns, marked.alias("marked"))


def with_repeated_key(rows: DataFrame, shared: DataFrame, most_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``rows`` whose key is in ``shared``, and about one in sixteen of the others."""
    return mark_keys(rows, shared, most_bits).where("marked").drop("marked")


def keep_decided(docs: DataFrame, identity: dict[str, Column], decisions: DataFrame, path: str) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with its columns.

    ``identity`` computes from a row what ``decisions`` knows it by, beside its column ``kept``. Of
    rows with the same identity at most one stays. Rows that a bitmap shows to be untouched don't move.
    """
    names = list(identity)
    (decisions.groupBy(*names).agg(F.bool_or("kept").alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1 OR NOT stays")
     .select(F.xxhash64(*names).alias("key"), "stays", *[F.col(n).alias(f"own_{n}") for n in names]).write.parquet(path))
    touched = docs.sparkSession.read.parquet(path)
    rows = docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in identity.items()]).withColumn("key", F.xxhash64(*names))
    marked, same = mark_keys(rows, touched), F.lit(True)
    for name in names:
        same &= F.col(name).eqNullSafe(F.col(f"own_{name}"))
    some, listed = marked.where("marked").drop("key"), touched.drop("key")
    return (marked.where("NOT marked").select("row").unionByName(some.join(listed, same, "left_anti").select("row"))
            .unionByName(some.join(listed.where("stays"), same, "left_semi").dropDuplicates(names).select("row")).select("row.*"))


def chain_copies(docs: DataFrame, shared: DataFrame, directory: DataFrame, path: str) -> DataFrame:
    """Write the index of texts whose key occurs more than once, one bucket per owner task, and read it back.

    ``shared`` holds those keys. Texts under one key are compared by their bytes;
    each different one is a link of the key's chain with its copies and the row that stays.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        normalised().alias("_plain")).withColumn("key", F.xxhash64("_plain"))
    repeated = with_repeated_key(texts, shared)
    links = (repeated.groupBy("key", "_plain", "n_chars").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
             .select("key", "n_chars", "_first", "_copies", F.sha2("_plain", 256).alias("text_sha256")))
    depths = [row.depth for row in directory.select("depth").distinct().collect()] or [0]
    bucket = F.array(*[F.struct(F.lit(d).alias("depth"), prefix(d).alias("prefix")) for d in depths])
    placed = (links.withColumn("_slot", F.explode(bucket)).select("*", "_slot.*").drop("_slot")
              .join(directory.select("depth", "prefix"), ["depth", "prefix"]))
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("_first").isNull().alias("none"), F.col("_first").alias("id")))
    (placed.repartition("depth", "prefix").groupBy("depth", "prefix", "key", "text_sha256")
     .agg(best.alias("_best"), F.sum("_copies").alias("group_size"))
     .select("depth", "prefix", "key", "text_sha256", F.col("_best.id").alias("keep_id"),
             (-F.col("_best.n")).alias("_keep_chars"), "group_size").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def find_exact_copies(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 and n_chars.

    Of equal texts the row with the most code points stays, then the smallest id;
    null ids come last. Of rows that repeat even the id and length, one stays. Null,
    empty and blank texts form one group.
    """
    path = new_run_dir(docs.sparkSession, "exact_copies")
    index_entries(docs).write.parquet(f"{path}/entries")
    entries = docs.sparkSession.read.parquet(f"{path}/entries")
    keys = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    keys.write.parquet(f"{path}/keys")
    keys = docs.sparkSession.read.parquet(f"{path}/keys")
    build_directory(keys, capacity).write.parquet(f"{path}/directory")
    chains = chain_copies(docs, keys.where("n > 1").select("key"), docs.sparkSession.read.parquet(f"{path}/directory"), f"{path}/chains")
    rows = entries.groupBy("key", "text_sha256", "n_chars", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    joined = rows.join(chains.drop("depth", "prefix"), ["key", "text_sha256"], "left")
    alone = F.col("group_size").isNull()
    stays = alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("_keep_chars")))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_rows")))
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (stays & (F.col("_copy") == 1)).alias("kept"), "text_sha256", "n_chars"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with its columns; one of each group of equal texts.

    Null, empty and blank texts are equal, so one of them stays.
    """
    path = new_run_dir(docs.sparkSession, "exact_copies")
    find_exact_copies(docs).write.parquet(f"{path}/decisions")
    identity = {"doc_id": F.col("doc_id"), "text_sha256": F.sha2(normalised(), 256),
                "n_chars": F.char_length(F.coalesce("text", F.lit(""))).cast("long")}
    return keep_decided(docs, identity, docs.sparkSession.read.parquet(f"{path}/decisions"), f"{path}/touched")


def exact_copy_groups(spark, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents and the row that stays of each."""
    return find_exact_copies(read_documents(spark, data_dir))

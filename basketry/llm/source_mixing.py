"""Mixing of sources by temperature.

A source with share p of all words gets a weight proportional to p to the power
of an exponent: 1 keeps the natural mix, 0 gives every source the same weight.
The exponent is bisected to the flattest mix that repeats no source more than a
limit (or to a wanted entropy). The budget is the least that holds every
document once, so no document is lost: the source with the largest ratio of share to
weight is read once, the others up to the limit. Each pass over a source is a
permutation of its blocks; the last, partial pass ends where the source's budget does.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import read_documents
from basketry.session import new_run_dir

BLOCKS = 1024
STEPS = 60


def mixing_weights(shares: dict[str, float], max_repeats: float | None = 2.0, entropy: float | None = None) -> dict[str, float]:
    """Normalised weights of the sources from their shares.

    With ``entropy`` (in nats) the exponent meets it as nearly as an exponent from 0 to 1 can;
    otherwise the mix is the flattest one that reads no source more than ``max_repeats`` times.
    """
    shares = {s: p for s, p in shares.items() if p > 0}

    def weights(exponent: float) -> dict[str, float]:
        raw = {s: p**exponent for s, p in shares.items()}
        return {s: w / sum(raw.values()) for s, w in raw.items()}

    def too_flat(mix: dict[str, float]) -> bool:
        if entropy is not None:
            return -sum(w * log(w) for w in mix.values()) > entropy
        ratios = [mix[s] / shares[s] for s in shares]
        return max(ratios) > max_repeats * min(ratios)

    if not shares or not too_flat(weights(0.0)):
        return weights(0.0) if shares else {}
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(weights(middle)) else (low, middle)
    return weights(high)


def source_repeats(shares: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """How often each source is read when the budget holds every document at least once."""
    if not weights:
        return {}
    least = min(weights[s] / shares[s] for s in weights)
    return {s: weights[s] / shares[s] / least for s in weights}


def block_of(key: Column, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks)).cast("int")


def place_in_mix(seed: int) -> Column:
    """Where a block of a source's pass stands in the mix, from 0 to 1."""
    return F.pmod(F.xxhash64("source", "pass", "block", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def block_budgets(words: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per source and block: full passes, the block's words and what the partial pass has left for it."""
    sizes = words.groupBy("source", "block").agg(F.sum("n_words").alias("_block_words")).join(repeats, "source")
    ordered = Window.partitionBy("source").orderBy(F.xxhash64("block"), "block")
    upto = F.sum("_block_words").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    sizes = sizes.withColumns({"_upto": upto, "_total": F.sum("_block_words").over(Window.partitionBy("source"))})
    budget = (F.col("repeats") - F.floor("repeats")) * F.col("_total")
    return sizes.select("source", "block", F.floor("repeats").cast("int").alias("_full"),
                        (budget - (F.col("_upto") - F.col("_block_words"))).alias("_left"), "_block_words")


def within_budget(rows: DataFrame, seed: int) -> DataFrame:
    """Of the blocks that the partial pass can't hold whole, the documents that it still takes."""
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64("key", "doc_id", F.lit(seed)), "key", "doc_id")
    return (rows.where((F.col("_left") > 0) & (F.col("_left") < F.col("_block_words")))
            .withColumn("_run", F.sum("n_words").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("_run") <= F.col("_left")).drop("_run"))


def plan_passes(words: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """One row per row of ``words`` and pass that reads it: pass, block and the place in the mix.

    ``words`` has source, doc_id, n_words, key and block. A partial pass takes whole blocks
    while they fit and then single documents of one more block.
    """
    placed = words.join(budgets, ["source", "block"])
    full = placed.withColumn("pass", F.explode(F.sequence(F.lit(1), "_full")))
    more = placed.withColumn("pass", F.col("_full") + 1)
    out = full.unionByName(more.where(F.col("_left") >= F.col("_block_words"))).unionByName(within_budget(more, seed))
    return out.withColumn("mix_order", place_in_mix(seed)).drop("_full", "_left", "_block_words")


def count_words(text: str = "text"):
    """Words of the text, at least 1 so that empty texts have a place too."""
    content = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (F.octet_length(content) - F.octet_length(F.replace(content, F.lit(" "), F.lit(""))) + 1).cast("long")


def plan_mix(docs: DataFrame, path: str, max_repeats: float, entropy: float | None, blocks: int,
             seed: int) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Written below ``path``: the words of every row of ``docs`` and the budgets of all blocks; and the sources' weights."""
    spark = docs.sparkSession
    (docs.select("doc_id", source_name().alias("source"), count_words().alias("n_words"), row_key().alias("key"))
     .withColumn("block", block_of(F.col("key"), blocks, seed)).write.parquet(f"{path}/words"))
    words = spark.read.parquet(f"{path}/words")
    # One row per source: a name of the corpus's catalogue, not of a document.
    totals = {r.source: r.n for r in words.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    shares = {s: n / sum(totals.values()) for s, n in totals.items()}
    weights = mixing_weights(shares, max_repeats, entropy)
    repeats = spark.createDataFrame([(s, r + 1e-9) for s, r in source_repeats(shares, weights).items()], "source string, repeats double")
    block_budgets(words, repeats).write.parquet(f"{path}/budgets")
    return words, spark.read.parquet(f"{path}/budgets"), weights


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None,
                blocks: int = BLOCKS, seed: int = 17) -> DataFrame:
    """The mix as rows of doc_id, source, n_words, pass, block, mix_order, weight and key.

    Every row of ``docs`` is read at least once; a null source counts as its own.
    Reading in ``mix_order`` interleaves the sources' blocks. ``key`` is a hash of id and text.
    """
    words, budgets, weights = plan_mix(docs, new_run_dir(docs.sparkSession, "source_mixing"), max_repeats, entropy, blocks, seed)
    table = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
    return plan_passes(words, budgets, seed).join(table, "source")


def source_name() -> Column:
    return F.coalesce("source", F.lit(""))


def row_key() -> Column:
    return F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))


def resample_documents(docs: DataFrame, max_repeats: float = 2.0, blocks: int = BLOCKS, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them and in its order, with its columns.

    Null and empty texts count as one word, a null source as a source of its own. Rows alike in
    id and text are read equally often.
    """
    path = new_run_dir(docs.sparkSession, "source_mixing")
    words, budgets, _ = plan_mix(docs, path, max_repeats, None, blocks, seed)
    # Budgets say how often a block is read. Only in each source's one divided block do documents differ.
    within_budget(words.join(budgets, ["source", "block"]), seed).select("key").distinct().write.parquet(f"{path}/divided")
    divided = docs.sparkSession.read.parquet(f"{path}/divided")
    rows = docs.select(F.struct("*").alias("row"), source_name().alias("source"), row_key().alias("key"))
    rows = rows.withColumn("block", block_of(F.col("key"), blocks, seed)).join(budgets, ["source", "block"])
    cut = (F.col("_left") > 0) & (F.col("_left") < F.col("_block_words"))
    times = F.col("_full") + (F.col("_left") >= F.col("_block_words")).cast("int")
    some = rows.where(cut).join(divided.withColumn("_again", F.lit(1)), "key", "left")
    reads = (rows.where(~cut).withColumn("_times", times)
             .unionByName(some.withColumn("_times", F.col("_full") + F.coalesce("_again", F.lit(0))).drop("_again")))
    return (reads.withColumn("pass", F.explode(F.sequence(F.lit(1), "_times"))).withColumn("_place", place_in_mix(seed))
            .select("row", "_place", "key").repartitionByRange("_place", "key").sortWithinPartitions("_place", "key").select("row.*"))


def mix_documents(spark, data_dir: str) -> DataFrame:
    """The mix of all documents in which no source repeats more than twice."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "source", "n_words", "pass", "block", "mix_order", "weight")

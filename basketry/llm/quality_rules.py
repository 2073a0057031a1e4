"""Quality rules whose thresholds follow the data.

What is normal differs between languages and sources, so each rule's limits
come from quantile sketches of its measure per language and source. Sketches
merge: a source with few documents takes the limits of its whole language.
Limits are joined back to the documents and decide which stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import read_documents
from basketry.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Per measure, the spread that counts as normal even where most documents are alike. Documents
#: with over a fifth of repeated words fail anyway, so for these the limit has to lie well below.
MEASURES = {"symbols_per_word": 0.05, "word_length": 0.5, "repeated_lines": 0.05, "repeated_words": 0.025}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words in windows of five that the text has twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        same = lambda s, x, k, step: F.coalesce(F.get(s, k + step)["h"] == x["h"], F.lit(False))
        gap = lambda p, x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))
        total = lambda p: F.aggregate(F.transform(p, lambda x, k: gap(p, x, k)), F.lit(0), lambda a, x: a + x)
        places = lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.when(k > 0, same(s, x, k, -1)).otherwise(False) | same(s, x, k, 1)), lambda x: x["i"]))
        entries = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(entries, lambda s: let(places(s), total)))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, covered)).cast("long")


def text_measures(text: str = "text") -> Column:
    """Struct of the base counts of a whole text; all zero for null, empty and blank texts."""
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(content, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(WORD))
    return let(words, lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(content, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"))))


def fences(measured: DataFrame, width: float, least_rows: int, accuracy: int) -> DataFrame:
    """Per language and source, the limits ``<measure>_low`` and ``<measure>_high``.

    Limits lie ``width`` interquartile ranges outside the quartiles. A source with
    fewer than ``least_rows`` documents in a language takes the language's merged sketch.
    """
    groups = measured.groupBy("_lang", "_source").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.kll_sketch_agg_double(m, F.lit(accuracy)).alias(m) for m in MEASURES])
    languages = groups.groupBy("_lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES])
    joined = groups.join(languages, "_lang")
    limits = []
    for measure, normal in MEASURES.items():
        sketch = F.when(F.col("_rows") >= least_rows, F.col(measure)).otherwise(F.col(f"{measure}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(normal)) * width
        limits += [(low - spread).alias(f"{measure}_low"), (high + spread).alias(f"{measure}_high")]
    return joined.select("_lang", "_source", *limits)


def apply_quality_rules(docs: DataFrame, width: float = 4.0, least_rows: int = 200, accuracy: int = 400) -> DataFrame:
    """Base counts, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    windows. ``kept``: base passed and every measure within its group's limits.
    A null language or source is a group of its own.
    """
    path = f"{new_run_dir(docs.sparkSession, 'quality_rules')}/measures"
    (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source"),
                 text_measures().alias("_m")).select("doc_id", "_lang", "_source", "_m.*").write.parquet(path))
    words = F.greatest(F.col("n_words"), F.lit(1)) + 10
    measured = docs.sparkSession.read.parquet(path).withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "symbols_per_word": F.col("n_symbols") / words, "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 2), "repeated_words": F.col("n_repeat_words") / words})
    limits = fences(measured.where(~F.col("base_failed")), width, least_rows, accuracy)
    inside = F.lit(True)
    for measure in MEASURES:
        inside &= F.coalesce(F.col(measure).between(F.col(f"{measure}_low"), F.col(f"{measure}_high")), F.lit(True))
    return measured.join(limits, ["_lang", "_source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"))


def judge_documents(spark, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return apply_quality_rules(read_documents(spark, data_dir))

"""Corpus operators against plain versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import re
import zlib
from collections import Counter
from urllib.parse import quote, quote_plus

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import balanced_shards, exact_copies, quality_model, quality_rules, secret_scan
from basketry.llm import source_mixing, suffix_automaton, suffix_merge, token_ids

SCHEMA = "doc_id long, text string, lang string, source string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 97}x{i}" for i in range(120))
TEXTS = [
    (1, LONG, "en", "a", "k"), (2, LONG, "en", "a", None), (3, "start " + LONG[:600] + " end", None, "b", "k"),
    (4, LONG + " more words at the end", "en", None, "k"), (5, "", "en", "b", "k"), (6, None, None, None, None),
    (7, "It's  a\n\nshort é text", "fr", "b", "k"), (7, "It's  a\n\nshort é text", "fr", "b", "k"), (None, "no id here", "fr", "b", "k"),
    (8, "say it again and again " * 40, "en", "a", "k"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA)


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 9), (40, 16), (9, 4)])
def test_chunked_ids_equal_those_of_the_whole_text(docs, chunk, overlap):
    ranks = token_ids.read_ranks(docs.sparkSession, os.path.join(os.environ["TOKENIZER_DIR"], token_ids.RANK_FILE))
    encoding = token_ids.load_encoding(ranks)
    rows = token_ids.encode_texts(docs, ranks, chunk_chars=chunk, overlap_chars=overlap).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert encoding.decode_bytes(row.ids) == (row.text or "").encode()


def test_base_counts(docs):
    for row in quality_rules.apply_quality_rules(docs.where("doc_id IS NOT NULL")).collect():
        words = WORD.findall(next(t[1] for t in TEXTS if t[0] == row.doc_id) or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_repetition_unusual_for_its_source_is_rejected(spark):
    plain = [" ".join(f"word{i}x{k}" for k in range(100)) for i in range(250)]
    words = " ".join([*plain[0].split()[:92], *plain[0].split()[:8]])  # 16 of 100 words, within the base rule
    lines = "\n".join(f"read more here\n{' '.join(f'line{i}y{k}' for k in range(8))}" for i in range(10))
    once = f"{plain[1]}\nread more here\n{plain[2]}\nread more here"
    texts = [*plain, words, lines, once]
    rows = quality_rules.apply_quality_rules(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"))
    assert rows.where("base_failed").isEmpty()
    assert {r.doc_id for r in rows.where("NOT kept").collect()} == {250, 251}


def test_one_of_equal_texts_stays(docs):
    rows = exact_copies.find_exact_copies(docs, capacity=1).collect()
    assert Counter(r.kept for r in rows) == {True: 7, False: 3}
    assert {r.keep_id for r in rows if r.doc_id in (1, 2)} == {1}
    stays = exact_copies.drop_exact_copies(docs)
    assert stays.columns == docs.columns and stays.count() == 7


def test_repeated_bytes(docs):
    texts = {t[0]: (t[1] or "").encode() for t in TEXTS}
    count = Counter(t[i:i + 200] for t in [(x[1] or "").encode() for x in TEXTS] for i in range(len(t) - 199))
    for row in suffix_merge.remove_repeated_bytes(docs).collect():
        text = texts[row.doc_id]
        gone = {i + k for i in range(len(text) - 199) if count[text[i:i + 200]] > 1 for k in range(200)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)


def test_earlier_passages(docs):
    for row in suffix_automaton.remove_earlier_passages(docs.where("doc_id IS NOT NULL")).collect():
        words = WORD.findall(next(t[1] for t in TEXTS if t[0] == row.doc_id) or "")
        earlier = {tuple(w[i:i + 13]) for t in TEXTS if t[0] and t[0] < row.doc_id for w in [WORD.findall(t[1] or "")] for i in range(len(w) - 12)}
        gone = {i + k for i in range(len(words) - 12) if tuple(words[i:i + 13]) in earlier for k in range(13)}
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_shards_are_even_and_gapless(docs):
    rows = balanced_shards.shard_by_metadata(docs, 3).collect()
    for shard in range(3):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_mix_reads_every_document_and_keeps_the_limit(docs):
    weights = source_mixing.mixing_weights({"a": 0.9, "b": 0.1}, 2.0)
    assert source_mixing.source_repeats({"a": 0.9, "b": 0.1}, weights) == pytest.approx({"a": 1.0, "b": 2.0})
    assert source_mixing.resample_documents(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_secrets_in_nested_layers():
    secret = 'password = "hunter2hunter2"'  # made up for the test
    packed = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    text = f"é {packed} end %70assword%3Dabcdefgh"
    found = secret_scan.find_secrets(text)
    assert ("assign", 2, 2 + len(packed), 2) in found  # base64 and gzip open in one step
    assert any(text[s:e] == "%70assword%3Dabcdefgh" for _, s, e, _ in found)
    assert secret_scan.find_secrets("") == []


@pytest.mark.parametrize("times", [1, 2, 3, 30000])
def test_secrets_behind_signs_escaped_many_times(times):
    text = f"see %41%{'25' * times}70assword%3Dabcdefgh end"  # made up for the test
    found = [x for x in secret_scan.find_secrets(text) if x[0] == "assign"]
    assert [text[start:end] for _, start, end, _ in found] == [f"%{'25' * times}70assword%3Dabcdefgh"]


def test_every_copy_of_an_encoded_secret_is_found():
    secret = base64.b64encode(b"token = abcdefgh12").decode()  # made up for the test
    outer = base64.b64encode(f"first {secret}".encode()).decode()
    text = f"{secret} and {secret} in %20 {outer} {outer}"
    found = secret_scan.find_secrets(text)
    for part, depth in ((secret, 1), (outer, 2)):
        assert [x for x in found if text[x[1]:x[2]] == part] == [("assign", m.start(), m.end(), depth) for m in re.finditer(re.escape(part), text)]
    assert len(found) == 4


def test_secrets_in_usual_forms_of_encoding():
    secret = "some words before it, token = abcdefgh12, and then some more é words to fill the lines"  # made up for the test
    plain, zipped = base64.b64encode(secret.encode()).decode(), gzip.compress((secret + LONG).encode(), mtime=0)
    packed = base64.b64encode(zipped).decode()
    wrap = lambda text, width, end="\n": end.join(text[i:i + width] for i in range(0, len(text), width))
    forms = [wrap(plain, 20), wrap(plain, 76, "\r\n"), wrap(plain, 30, "\n    "), wrap(packed, 76), wrap(packed.rstrip("="), 64), plain, packed,
             quote(zipped), quote_plus(zipped), quote_plus(zlib.compress(secret.encode())), "".join(f"%{x:02x}" for x in zipped)]
    for form in forms:
        for before, after in (("", ""), ("see below\n", "\n\nend"), ("/cb/", " end"), ("backup-", " end"), ("my_file_", "\n"), ("a=1&b=", "&c=2")):
            found = secret_scan.find_secrets(before + form + after)
            assert ("assign", len(before), len(before + form), 1) in found, (before, form)
            assert sum(x[0] == "assign" for x in found) == 1
    values = [base64.b64encode(f"token = abcdefg{i}".encode()).decode() for i in range(100, 105)]  # one to a line
    assert [x[1:3] for x in secret_scan.find_secrets("\n".join(values))] == [(25 * i, 25 * i + 24) for i in range(5)]


def test_classifier_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality_model.score_document_quality(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    own = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in own) >= 0.9 * len(own)


def test_bitmap_lets_every_repeated_key_pass(spark):
    rows = spark.range(4000).select("id", F.xxhash64(F.when(F.col("id") < 200, F.col("id") % 50).otherwise(F.col("id"))).alias("key"))
    shared = rows.groupBy("key").count().where("count > 1").select("key")
    passed = {r.id for r in exact_copies.with_repeated_key(rows, shared).collect()}
    assert set(range(200)) <= passed and len(passed) < 400
    assert exact_copies.with_repeated_key(rows, shared.limit(0)).isEmpty()


def test_repeats_are_found_among_more_strings_than_16_bits_can_number():
    """Shards of random bytes, made up for the test, that share one passage; only its windows repeat."""
    draw, window = np.random.default_rng(5), suffix_merge.WINDOW
    passage = draw.integers(0, 256, window + 9, dtype=np.uint8).tobytes()
    contexts = [draw.integers(0, 256, 30_000, dtype=np.uint8).tobytes() for _ in range(6)]
    contexts[0] = contexts[0][:100] + passage + contexts[0][100:]
    contexts[5] = contexts[5][:29_000] + passage + contexts[5][29_000:]
    sizes = np.array([len(c) - window + 1 for c in contexts])
    found = suffix_merge.repeated_windows(contexts, sizes)
    assert [np.flatnonzero(f).tolist() for f in found] == [list(range(100, 110)), [], [], [], [], list(range(29_000, 29_010))]


def test_transforms_are_merged_in_steps_of_eight_bytes(monkeypatch):
    """Two equal shards need every round; sorting must not grow with the passage's bytes one by one."""
    rounds, compare = [], np.array_equal
    monkeypatch.setattr(suffix_merge.np, "array_equal", lambda a, b: rounds.append(1) or compare(a, b))
    text = np.random.default_rng(6).integers(0, 256, 5_000, dtype=np.uint8).tobytes()
    found = suffix_merge.repeated_windows([text, text], np.array([4_801, 4_801]))
    assert all(f.all() for f in found)
    assert len(rounds) <= suffix_merge.WINDOW // 8


def test_labels_meet_statistics_instead_of_texts(spark, docs, monkeypatch):
    """The quality model's training join reads no text, so its shuffle stays small."""
    seen, fit = [], quality_model.fit_quality_model
    monkeypatch.setattr(quality_model, "fit_quality_model", lambda rows: seen.append(rows) or fit(rows))
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int")
    kept = quality_model.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "text#" not in plan

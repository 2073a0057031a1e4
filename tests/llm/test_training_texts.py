"""Token ids by prefixes and fill-in-the-middle texts against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import infill, prefix_tokens

SCHEMA = "doc_id long, text string, output string"
ODD = ["", None, " ", "\n\n  \t x", "It's 12³ ½ ok_now __init__ (x)!", "é漢字かな 한국어 ١٢ 🎉🎉", "a<|endoftext|> b<|endoftext|><|endoftext|>",
       "\x00\x1c\x1f end", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "՘ unassigned \U000323b0 letters", "the cat  sat   ", "x" * 3000,
       "<P>marked", "half <P", ">S<", "It's 12³ ½ ok_now __init__ (x)!"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], prefix_tokens.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    with open(vocabulary, "rb") as file:
        return prefix_tokens.PrefixEncoder(file.read())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*((i, text, "x") for i, text in enumerate(ODD)), (None, "no id", None), (3, ODD[3], "x")], SCHEMA)


def test_ids_equal_those_of_the_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    assert prefix_tokens.encode_by_prefix(docs).count() == len(ODD) + 2
    for row in prefix_tokens.encode_by_prefix(docs.where("doc_id IS NOT NULL")).collect():
        assert row.ids == library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False) == (ODD[row.doc_id] or "")


def test_ids_of_random_words(encoder, vocabulary):
    library, draw = Tokenizer.from_file(vocabulary), random.Random(7)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 30))) for letters in ("ab", "etaoin", "aeé ", "=-_#", "0123 ", "the in") for _ in range(300)]
    ids, counts = encoder.encode(texts)
    for text, end, count in zip(texts, np.cumsum(counts), counts):
        assert ids[end - count:end].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_texts_are_read_in_stretches(encoder, monkeypatch):
    text = "one two  three\n\nfour's 55 " * 50 + "z" * 200
    whole = encoder.encode([text, "", text])
    monkeypatch.setattr(prefix_tokens, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(prefix_tokens, "KEPT_WORDS", 3)
    monkeypatch.setattr(prefix_tokens.stretches, "__defaults__", (10,))
    parts = encoder.encode([text, "", text])
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts)) and whole[1][1] == 0


def test_settled_characters_split_like_the_library(encoder):
    for code in range(0x20000):
        if prefix_tokens.SETTLED.fullmatch(chr(code)):
            text = f"a{chr(code)}a1{chr(code)}1!{chr(code)}! {chr(code)}"
            assert prefix_tokens.WORD.findall(text) == [text[a:b] for _, (a, b) in encoder.splitter.pre_tokenize_str(text)], hex(code)


def test_decoding_ids_that_cut_characters(encoder, vocabulary):
    library, draw = Tokenizer.from_file(vocabulary), random.Random(3)
    for _ in range(200):
        ids = [draw.randrange(len(encoder.bytes_of)) if draw.random() < .5 else draw.randrange(256) for _ in range(12)]
        assert prefix_tokens.decode_ids(ids, encoder.bytes_of) == library.decode(ids, skip_special_tokens=False)


def plain_infill(key: str, text: str) -> tuple:
    draws = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in draws[:2])
    if draws[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infill_arranges_and_restores(spark, docs):
    texts = {i: text or "" for i, text in enumerate(ODD)} | {None: "no id"} | {i: f"é text number {i} 🎉" * (i % 4) for i in range(100, 400)}
    more = spark.createDataFrame([(i, texts[i], None) for i in range(100, 400)], SCHEMA)
    made = infill.infill_documents(docs.union(more))
    rows = made.withColumn("back", infill.restored("output", "form")).collect()
    assert len(rows) == len(texts) + 1 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id]
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == plain_infill("" if row.doc_id is None else str(row.doc_id), text)
        assert (row.n, row.back.content, row.back.sha256) == (len(text), text, hashlib.sha256(text.encode()).hexdigest())
        assert row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()


def test_no_documents(docs):
    none = docs.limit(0)
    assert infill.infill_documents(none).isEmpty() and prefix_tokens.encode_by_prefix(none).isEmpty()

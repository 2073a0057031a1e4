"""Byte-level BPE of whole texts, one prefix at a time.

The encoding of any prefix ends in exactly one token, and what stands before that token is the
encoding of the shorter prefix. So one pass over a word finds its ids: an automaton built from the
vocabulary names the tokens that are suffixes of each prefix, and the one that can follow the last
token of the prefix before it is stored. Two tokens can follow each other unless their bytes
would have been merged across the border. Following the stored tokens back from the end gives
the ids. The work grows with the length of a word, however long it is.

Words repeat, so every Python worker keeps the ids of those it met last.
"""

from __future__ import annotations

import gc
import hashlib
import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.texts import read_documents

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
# Characters that every Unicode version and ``WORD`` class alike as letters, digits, white space and others.
SETTLED = re.compile(r"[\x00-\x1B\x20-\xB1\xB4-\xB8\xBA\xBB\xBF-՗֐-ࢇ -⁤₠-⃀　-〆〈-〠ぁ-ㆎ一-鿿가-힣\U0001F300-\U0001F64F]*")
BREAK = re.compile(r"(?<=\S)\s")
STRETCH_CHARS = 1 << 20
KEPT_WORDS = 1 << 20
WORDS_AT_ONCE = 1 << 18
KEPT_WORD_CHARS = 64
KEPT_PAIRS = 1 << 20
KEPT_MOVES = 1 << 20


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves, other bytes for the characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def token_bytes(described: dict) -> list[bytes]:
    """The bytes of every token of a tokenizer's description, by id."""
    byte_of, vocabulary = byte_characters(), described["model"]["vocab"]
    whole = {token["id"]: token["content"].encode() for token in described["added_tokens"]}
    found = [b""] * (max([*vocabulary.values(), *whole]) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(byte_of[x] for x in token)
    for number, token in whole.items():
        found[number] = token
    return found


class SuffixAutomaton(dict):
    """Names the tokens that are suffixes of what was read.

    A state is the longest suffix of the text so far that some token begins with. The mapping leads from
    ``state << 8 | byte`` to the next state; moves that no token makes are added when first needed. ``suffixes`` has each state's tokens, the longest first.
    """

    def __init__(self, tokens: dict[bytes, int]):
        super().__init__()
        ends, shorter = {}, [0]
        levels: list[list[tuple[int, int, int]]] = [[] for _ in range(max(map(len, tokens)))]
        for token, number in tokens.items():
            state = 0
            for depth, byte in enumerate(token):
                move = state << 8 | byte
                if move not in self:
                    self[move] = len(shorter)
                    shorter.append(0)
                    levels[depth].append((state, byte, self[move]))
                state = self[move]
            ends[state] = number
        self.shorter, self.suffixes = shorter, [()] * len(shorter)
        for state, byte, to in (x for level in levels for x in level):
            shorter[to] = self[shorter[state] << 8 | byte] if state else 0
            self.suffixes[to] = ((ends[to],) if to in ends else ()) + self.suffixes[shorter[to]]

    def __missing__(self, move: int) -> int:
        state = move >> 8
        to = self[self.shorter[state] << 8 | move & 255] if state else 0
        if len(self) < KEPT_MOVES:
            self[move] = to
        return to


class TokenPairs(dict):
    """Whether two tokens stay apart when their joined bytes are encoded, by ``left << 32 | right``."""

    def __init__(self, merges: list[tuple[int, int, int]], tokens: int):
        super().__init__()
        self.made, self.parts, self.merges = [-1] * tokens, {}, {}
        for rank, (left, right, token) in enumerate(merges):
            self.made[token], self.parts[token], self.merges[left, right] = rank, (left, right), rank

    def __missing__(self, pair: int) -> bool:
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[pair] = apart = self.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return apart

    def stay_apart(self, left: int, right: int) -> bool:
        """Goes back in time from the finished tokens.

        The merge made last is taken apart, which brings back the neighbours that stood at the border before it.
        They must not have had a merge of their own that came first. Of equal merges the left one comes first.
        """
        left_until = right_until = math.inf
        while True:
            rank = self.merges.get((left, right), math.inf)
            if rank < left_until and rank <= right_until:
                return False
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return True


class PrefixEncoder:
    """Encodes with one vocabulary; remembers the ids of the words that it met last."""

    def __init__(self, content: bytes):
        described = json.loads(content)
        self.splitter = Tokenizer.from_str(content.decode()).pre_tokenizer
        vocabulary, self.bytes_of = described["model"]["vocab"], token_bytes(described)
        self.whole = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.added = re.compile(f"({'|'.join(map(re.escape, sorted(self.whole, key=len, reverse=True))) or '(?!)'})")
        self.width_of = [len(token) for token in self.bytes_of]
        self.automaton = SuffixAutomaton({self.bytes_of[number]: number for number in vocabulary.values()})
        merges = (merge if isinstance(merge, list) else merge.split(" ") for merge in described["model"]["merges"])
        self.apart = TokenPairs([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], len(self.bytes_of))
        self.known: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of ascending words, as little-endian unsigned 32-bit integers.

        ``last`` holds the last token of every prefix. Words that begin alike share those of their common prefix.
        """
        moves, suffixes, width_of, apart = self.automaton, self.automaton.suffixes, self.width_of, self.apart
        found, before, last, states = {}, b"", [], [0]
        for word in words:
            if word in self.whole:
                found[word] = pack("<I", self.whole[word])
                continue
            text, same = word.encode(), 0
            for same, (a, b) in enumerate(zip(text, before)):
                if a != b:
                    break
            else:
                same = min(len(text), len(before))
            del last[same:], states[same + 1:]
            before, state = text, states[same]
            for end in range(same, len(text)):
                state = moves[state << 8 | text[end]]
                states.append(state)
                for token in suffixes[state]:
                    start = end - width_of[token]
                    if start < 0 or apart[last[start] << 32 | token]:
                        last.append(token)
                        break
            ids, at = [], len(text) - 1
            while at >= 0:
                ids.append(last[at])
                at -= width_of[last[at]]
            found[word] = pack(f"<{len(ids)}I", *reversed(ids))
        return found

    def split(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return WORD.findall(text)
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a stretch at a time. Added tokens are found first and stand alone."""
        for part in self.added.split(text):
            if part in self.whole:
                yield [part]
            else:
                yield from map(self.split, stretches(part))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, one after another, and how many each text has.

        The search for cycles is put off meanwhile: nothing here makes any, and every search would walk all words.
        """
        counts, ids = np.zeros(len(texts), np.int64), []
        words: list[str] = []
        rows: list[tuple[int, int]] = []

        def look_up() -> None:
            column = pa.array(words, pa.string()).dictionary_encode()
            distinct = column.dictionary.to_pylist()
            missing = sorted(word for word in distinct if word not in self.known)
            new = self.word_ids(missing)
            of_word = [self.known.get(word) or new[word] for word in distinct]
            if len(self.known) + len(new) > KEPT_WORDS:
                self.known.clear()
            self.known.update((word, x) for word, x in new.items() if len(word) <= KEPT_WORD_CHARS)
            flat, index = np.frombuffer(b"".join(of_word), "<u4"), column.indices.to_numpy()
            sizes = np.fromiter(map(len, of_word), np.int64, len(of_word)) // 4
            size, start = sizes[index], (np.cumsum(sizes) - sizes)[index]
            ids.append(flat[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())])
            owner = np.repeat(*np.array(rows, np.int64).reshape(-1, 2).T)
            counts[:] += np.bincount(owner, size, len(texts)).astype(np.int64)
            words.clear()
            rows.clear()

        searching = gc.isenabled()
        gc.disable()
        try:
            for row, text in enumerate(texts):
                for part in self.words(text):
                    words.extend(part)
                    rows.append((row, len(part)))
                    if len(words) >= WORDS_AT_ONCE:
                        look_up()
            look_up()
        finally:
            if searching:
                gc.enable()
        return np.concatenate(ids), counts


def stretches(text: str, size: int = STRETCH_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size``, cut before white space that follows other characters: words end there."""
    at = 0
    while len(text) - at > size:
        cut = BREAK.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def decode_ids(ids: list[int], bytes_of: list[bytes]) -> str:
    """The text of ``ids``; bytes that are no characters become replacement characters."""
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_encoder(content: bytes) -> PrefixEncoder:
    return PrefixEncoder(content)


def read_vocabulary(spark, path: str) -> bytes:
    """Content of a tokenizer's description, on the driver's disk or in any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_column(text: str | Column, content: Broadcast) -> Column:
    """Column: ``ids`` of whole texts, their digest as little-endian unsigned 32-bit integers, and the text ``decoded``.

    All three come from one pass, so that no ids have to travel back to Python.
    """

    @F.arrow_udf("struct<ids: array<int>, ids_sha256: string, decoded: string>")
    def convert(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(content.value)
        ids, counts = encoder.encode([x.as_py() or "" for x in texts])
        ends = np.cumsum([0, *counts])
        rows = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
        digests = pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows], pa.string())
        decoded = pa.array([decode_ids(row.tolist(), encoder.bytes_of) for row in rows], pa.string())
        lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))
        return pa.StructArray.from_arrays([lists, digests, decoded], ["ids", "ids_sha256", "decoded"])

    # Spark would repeat a deterministic function for every use of its result.
    return convert.asNondeterministic()(text)


def encode_by_prefix(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, their digest and the text ``decoded`` from them, one row per row of ``docs``.

    Null texts count as empty; repeated rows are encoded alike; other columns are left out.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_vocabulary(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"))
    return docs.select("doc_id", encode_column("text", content).alias("_found")).select("doc_id", "_found.*")


def prefix_token_digests(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return encode_by_prefix(read_documents(spark, data_dir)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

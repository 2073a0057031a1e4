"""Secret scan that also reads encoded layers of a text.

A worklist starts with the text itself. Every layer is scanned for secrets and
unwrapped one step in each way that applies: URL escapes, Unicode escapes,
base64 runs, and compressed content of either. New contents join the list until
none is left. Equal contents are read once, so cycles end, and what they hold is
reported at every place where they occur. An unescaped layer carries, per
character, the span of the text that it came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import accumulate
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.texts import read_documents

KINDS = ("assign", "access", "hex", "unread")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# A percent sign that was escaped again and again opens in one step, however often.
ESCAPED = re.compile(r"(%(?:25){2,})|((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})")
CONTROL = re.compile(rb"[\x00-\x08\x0E-\x1F\x7F]")
# Base64 may be wrapped over lines, and stand in a path or behind a joined word.
PACKED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]+(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
JOINT = re.compile(r"[+/_-]")
STANDARD = str.maketrans("-_", "+/")
LEAST_RUN, WRAPPED = 16, 60
# Gzip or zlib bytes in URL escapes; encoders leave letters, digits and some signs as they are.
ZIPPED = re.compile(r"%1[Ff]%8[Bb]|(?:x|%78)(?:%01|%5[Ee]|%9[Cc]|%[Dd][Aa])")
URL_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~!*'();:@&=+$,/?#\[\]-]){1,256}")
# Quick tests over whole batches: a text that passes no list of tests needs no closer look. Base64 of a
# secret, or of compressed bytes, mixes digits or capitals into its small letters; long plain words don't.
HINTS = {
    "assign": [r"(?i)password|passwd|secret|token|api_?key"], "access": [r"AKIA[A-Z0-9]{16}"], "hex": [r"[0-9a-f]{24}"],
    "escaped": [r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f{]|\\x[0-9A-Fa-f]"],
    "packed": [r"[a-z][A-Z]|[0-9][A-Za-z]|[A-Za-z][0-9]", r"(?:[A-Za-z0-9+/_-](?:\r?\n[\x20\t]*)?){16}"],
}
LAYER_BYTES = 64 << 20
SPANS = "array<struct<kind:string,start:int,end:int,layer:int>>"


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets written openly: assignments with a value of 6 or more, access keys, long hex runs."""
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= 6:
            yield "assign", match.start(), match.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


class Layer:
    """A text and, per character, the original span it stands for (``None``: its own place)."""

    def __init__(self, text: str, spans: list[tuple[int, int]] | None = None, depth: int = 0):
        self.text, self.spans, self.depth = text, spans, depth

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.spans is None:
            return start, end
        return min(x for x, _ in self.spans[start:end]), max(x for _, x in self.spans[start:end])


def is_zipped(content: bytes) -> bool:
    """Whether content begins as gzip or zlib does."""
    return content[:2] == b"\x1f\x8b" or (content[:1] == b"\x78" and len(content) > 2 and int.from_bytes(content[:2], "big") % 31 == 0)


def inflate(blocks: Iterable[bytes], limit: int) -> tuple[bytes | None, int, bool]:
    """What a gzip or zlib stream holds, as far as it can be read, how many bytes it takes, and whether it is whole.

    ``None`` if it holds more than ``limit``.
    """
    unpacker, opened, taken = zlib.decompressobj(47), bytearray(), 0
    blocks, single = iter(blocks), []
    while block := single.pop() if single else next(blocks, b""):
        before = unpacker.copy()
        try:
            opened += unpacker.decompress(block, limit + 1 - len(opened))
        except zlib.error:
            if len(block) == 1:
                break
            unpacker, single = before, [block[i:i + 1] for i in reversed(range(len(block)))]  # what precedes the fault counts
            continue
        taken += len(block) - len(unpacker.unused_data)
        if len(opened) > limit:
            return None, taken, False
        if unpacker.eof:
            break
    return bytes(opened), taken, unpacker.eof


def readable(content: bytes) -> int:
    """How many of the first bytes are text."""
    try:
        content.decode()
    except UnicodeDecodeError as error:
        content = content[:error.start]
    control = CONTROL.search(content)
    return control.start() if control else len(content)


def unescape(layer: Layer) -> Layer | None:
    """The layer with every URL and Unicode escape replaced; ``None`` if it has none."""
    pieces, spans, at = [], [], 0
    for match in ESCAPED.finditer(layer.text):
        start, end = match.span()
        pieces.append(layer.text[at:start])
        spans += [layer.origin(i, i + 1) for i in range(at, start)]
        at = end
        if match[1]:
            decoded = "%"
            spans.append(layer.origin(start, end))
        elif match[2]:
            content = bytes.fromhex(match[2].replace("%", ""))
            decoded, place = content.decode(errors="replace"), start
            for char in decoded:
                width = 3 * (len(char.encode()) if char != "�" else 1)
                spans.append(layer.origin(place, max(place + 1, min(place + width, end))) if place < end else layer.origin(end - 1, end))
                place += width
        else:
            code = int(match[3] or match[4] or match[5], 16)
            decoded = chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
            spans.append(layer.origin(start, end))
        pieces.append(decoded)
    if not at:
        return None
    pieces.append(layer.text[at:])
    spans += [layer.origin(i, i + 1) for i in range(at, len(layer.text))]
    return Layer("".join(pieces), spans, layer.depth + 1)


def url_blocks(text: str, at: int, space: str) -> Iterator[bytes]:
    """The bytes that URL escapes and the plain characters between them stand for; a plus is ``space``."""
    while match := URL_BYTES.match(text, at):
        at = match.end()
        yield unquote_to_bytes(match[0].replace("+", space))


def unzip_escaped(text: str, limit: int) -> Iterator[tuple[str | None, int, int]]:
    """What compressed bytes in URL escapes hold, with their spans; ``None`` if larger than ``limit``."""
    at = 0
    while match := ZIPPED.search(text, at):
        at = match.start()
        forms = [inflate(url_blocks(text, at, space), limit) for space in "+ "]  # web forms write a space as a plus
        opened, taken, _ = max(forms, key=lambda x: (x[2], x[0] is None, x[1]))
        size = 0 if opened is None else readable(opened)
        if opened is None:
            taken = sum(map(len, url_blocks(text, at, "+")))
        elif not size:
            at += 1
            continue
        for _ in range(taken):
            at += 3 if text[at] == "%" else 1
        yield None if opened is None else opened[:size].decode(errors="ignore"), match.start(), at


def decode(run: str) -> bytes:
    """Bytes of base64 without its padding; a single character left over is not read."""
    return base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "==")


def assigns(line: str) -> bool:
    """Whether a short base64 line holds an assignment of its own."""
    content = decode(line) if LEAST_RUN <= len(line) < WRAPPED else b""
    return bool(content) and readable(content) == len(content) and any(kind == "assign" for kind, _, _ in find_plain(content.decode()))


def open_run(run: str, start: int, ends: list[int], fits: Callable[[int, int], bool], limit: int) -> tuple[str | None, int]:
    """The text that base64 from ``start`` on holds, decompressed if need be, and where it ends.

    Text goes to the last of ``ends`` up to which all is readable. ``None`` if larger than ``limit``.
    """
    size = 64
    while (good := readable(content := decode(run[start:start + size]))) >= len(content) - 3 and start + size < len(run):
        size *= 4
    last = bisect_right(ends, start + (4 * good + 3) // 3) - 1
    while last >= 0 and ends[last] - start >= LEAST_RUN:
        if fits(start, ends[last]):
            return content[:(ends[last] - start) * 3 // 4].decode(errors="ignore"), ends[last]
        last -= 1
    if not is_zipped(content):
        return "", start
    opened, taken, whole = inflate((decode(run[i:i + 4096]) for i in range(start, len(run), 4096)), limit)
    if opened is None:
        return None, len(run)
    end = min(start + (4 * taken + 2) // 3, len(run))
    if not whole:
        end = max(ends[bisect_right(ends, end) - 1] if ends[0] <= end else end, start + 1)
    return opened[:readable(opened)].decode(errors="ignore"), end


def unpack(text: str, limit: int) -> Iterator[tuple[str | None, int, int]]:
    """What base64 runs hold, decompressed if need be, with their spans; ``None`` if larger than ``limit``.

    Content may begin with the run, a line, or after a sign that also joins words and paths.
    """
    for match in PACKED.finditer(text):
        if match.end() - match.start() < LEAST_RUN:
            continue
        lines = match[0].rstrip("=").split()
        run, breaks = "".join(lines), [0, *accumulate(map(len, lines))]
        padding = len(match[0]) - len(match[0].rstrip("="))
        places = range(*match.span()) if len(lines) == 1 else [i for i in range(*match.span()) if not text[i].isspace()]
        joints = [x.start() for x in JOINT.finditer(run)]
        ends = sorted({*breaks[1:], *joints})
        run = run.translate(STANDARD)

        def fits(start: int, end: int) -> bool:
            """Whether the last line belongs to the ones before: encoders pad what they wrap, or wrap at a usual width."""
            line = bisect_left(breaks, end) - 1
            return (breaks[line] <= start or (end - start + padding * (end == len(run))) % 4 == 0
                    or breaks[line] - breaks[line - 1] >= WRAPPED)

        begin = reached = 0
        for start in sorted({*breaks[:-1], *(x + 1 for x in joints)}):
            if len(run) - start < LEAST_RUN:
                break
            if start < reached and (start - begin) % 4 == 0:
                continue  # part of what was opened
            line = bisect_right(breaks, start)
            if line + 1 < len(breaks) and assigns(run[start:breaks[line]]) and assigns(run[breaks[line]:breaks[line + 1]]):
                content, end = decode(run[start:breaks[line]]).decode(), breaks[line]  # a list of values, not one wrapped
            else:
                content, end = open_run(run, start, ends, fits, limit)
            if content is None or content:
                begin, reached = start, end
                yield content, places[start], match.end() if end == len(run) else places[end - 1] + 1


def read_forms(text: str, layer_bytes: int) -> tuple[dict[tuple[str, int, int], int], list[tuple[str, int, int, int]]]:
    """Secrets of a text, as written and with its escapes replaced, and what its packed runs hold.

    Secrets are ``(kind, start, end)`` with their depth, contents ``(text, start, end, depth)``.
    """
    layer, found, held = Layer(text), {}, []
    while layer:
        for kind, start, end in find_plain(layer.text):
            found.setdefault((kind, *layer.origin(start, end)), layer.depth)
        for inner, start, end in (*unzip_escaped(layer.text, layer_bytes), *unpack(layer.text, layer_bytes)):
            if inner is None:
                found.setdefault(("unread", *layer.origin(start, end)), layer.depth + 1)
            else:
                held.append((inner, *layer.origin(start, end), layer.depth + 1))
        layer = unescape(layer)
    return found, held


def find_secrets(text: str, layer_bytes: int = LAYER_BYTES) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, layer)`` of every secret, in code points of ``text``; layer 0 is the text itself.

    A compressed layer that unfolds to more than ``layer_bytes`` is reported as ``unread``.
    """
    numbers, texts, above, kinds, nearest = {text: 0}, [text], [{}], [{}], []
    for number, own in enumerate(texts):  # grows while it is read
        secrets, held = read_forms(own, layer_bytes)
        if not number:
            found, places = secrets, held
        nearest += [(depth, kind, number) for (kind, _, _), depth in secrets.items()]
        for inner, _, _, depth in held:
            if inner not in numbers:
                numbers[inner] = len(texts)
                texts.append(inner)
                above.append({})
                kinds.append({})
            holders = above[numbers[inner]]
            holders[number] = min(depth, holders.get(number, depth))
    # What a text holds is also held by every text around it; the least depth comes first.
    heapify(nearest)
    while nearest:
        depth, kind, number = heappop(nearest)
        if kind not in kinds[number]:
            kinds[number][kind] = depth
            for holder, step in above[number].items():
                heappush(nearest, (depth + step, kind, holder))
    for inner, start, end, step in places:
        for kind, depth in kinds[numbers[inner]].items():
            found[kind, start, end] = min(step + depth, found.get((kind, start, end), step + depth))
    ranked = sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
    return [(*key, depth) for key, depth in ranked]


def secret_spans(text: str = "text"):
    """Column: ``find_secrets`` of each text as an array of structs; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        hit = pa.array([False] * len(texts))
        for tests in HINTS.values():
            hit = pc.or_(hit, reduce(pc.and_, [pc.match_substring_regex(texts, test) for test in tests]))
        rows = [[dict(zip(("kind", "start", "end", "layer"), x)) for x in find_secrets(t.as_py())] if h else []
                for t, h in zip(texts, hit.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "layer": pa.int32()})))

    return scan(F.col(text))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document the counts and digest of the openly written secrets and a list of all spans."""
    written = "concat_ws(':', x.kind, x.start, x.end)"
    spans = docs.select("doc_id", secret_spans().alias("_spans"))
    open_count = lambda kind: F.expr(f"cast(size(filter(_spans, x -> x.layer = 0 AND x.kind = '{kind}')) AS bigint)")
    return spans.select(
        "doc_id", open_count("assign").alias("n_assign"), open_count("access").alias("n_access"),
        open_count("hex").alias("n_hex"),
        F.expr(f"sha2(array_join(transform(filter(_spans, x -> x.layer = 0), x -> {written}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(_spans, x -> {written}), ',')").alias("spans"))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document, encoded ones included."""
    return scan_secrets(read_documents(spark, data_dir))

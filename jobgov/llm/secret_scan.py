"""Find secrets in texts, also inside encoded and compressed passages.

A text is scanned as it is, then every encoded passage in it (percent escapes,
Unicode escapes and character references, base64, compressed base64) is replaced by
what it stands for, and the result is scanned again, until nothing is left to
replace or a layer repeats.  Spans found in deeper layers are mapped back to the code points
of the text that they come from.

What base64 stands for takes its place only if it is printable text.  Anything else may be a long
word that looks like base64, so the passage stays, and its bytes are searched as a text of their own.
Letters, digits or slashes may stand right before base64, as in a path; such a passage is read from each of
the four places where a group of characters can begin, and from where compressed data does.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
WORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

PERCENT = r"(?:%[0-9A-Fa-f]{2})+"
ESCAPE = r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};)+"
#: Also a passage that is wrapped over several, perhaps indented lines.
BASE64 = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}"
ENCODED = re.compile(f"(?P<percent>{PERCENT})|(?P<escape>{ESCAPE})|(?P<base64>{BASE64})")
ONLY_BASE64 = re.compile(f"(?P<base64>{BASE64})")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_PART = re.compile(r"[A-Za-z0-9+/_=-]+")
#: How compressed data begins in base64: gzip, bzip2, xz, and after a slash zlib.
PACKED = re.compile(r"H4sI|Qlpo|[/_]Td6WF|(?<=[/_])e(?:J[w-z]|N[o-r]|AE)")
PLAIN_BASE64 = str.maketrans("-_", "+/", "= \t\r\n")
ONE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#([0-9]+);|&#[xX]([0-9A-Fa-f]+);")

#: A compressed passage is unpacked and searched in blocks of about this size, so that a small text can't
#: fill a task's memory.
BLOCK_BYTES = 8 << 20
#: So much of a block is searched again with the next one, for what lies across their border.
OVERLAP_BYTES = 1 << 20


class Piece(NamedTuple):
    """A decoded passage: its place in the new layer, in the old one, and the characters
    of the old layer that ``step`` bytes of the new one took (None: only the whole passage).
    ``lines`` says for each line of the passage how many encoded characters and how many
    characters at all come before it."""

    start: int
    end: int
    source_start: int
    source_end: int
    text: str
    step: tuple[int, int] | None
    lines: list[tuple[int, int]]


def scan(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of secrets that stand openly in a text."""
    found = []
    small = text.lower()
    if any(w in small for w in WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unpacker(data: bytes):
    """A decompressor for data that begins like compressed data, or None."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and not int.from_bytes(data[:2]) % 31:
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What all members of compressed data hold, in pieces; ``data`` itself if it isn't compressed,
    and what follows the last member as it is."""
    while data:
        unpacker, rest = _unpacker(data), data
        try:
            while unpacker and not unpacker.eof:
                piece = unpacker.decompress(rest, BLOCK_BYTES)
                rest = getattr(unpacker, "unconsumed_tail", b"")
                if piece:
                    yield piece
                elif not unpacker.eof:  # it ends early, or only looked compressed
                    unpacker = None
        except (zlib.error, OSError, EOFError, lzma.LZMAError):
            unpacker = None
        if not unpacker:
            yield data
            return
        data = unpacker.unused_data


def _text(data: bytes) -> str:
    """Data as text; a byte that is no UTF-8 becomes one character that no pattern matches."""
    return data.decode("utf-8", "surrogateescape")


def _readable(text: str) -> bool:
    return text.isprintable() or all(c.isprintable() or c in "\t\r\n" for c in text)


def _base64_texts(run: str) -> Iterator[tuple[str, tuple[int, int] | None]]:
    """The text that base64 stands for, and its step; several overlapping texts if it unpacks to a long one."""
    plain = run.translate(PLAIN_BASE64)
    plain = plain[:len(plain) - (len(plain) % 4 == 1)]
    data = base64.b64decode(plain + "=" * (-len(plain) % 4))
    pieces = _unpacked(data)
    first = next(pieces, b"")
    if first is data:
        yield _text(data), (3, 4)
        return
    block = bytearray()
    for piece in chain([first], pieces):
        block += piece
        if len(block) >= BLOCK_BYTES:
            yield _text(bytes(block)), None
            del block[:-OVERLAP_BYTES]
    yield _text(bytes(block)), None


def _decode(kind: str, run: str) -> tuple[str, tuple[int, int] | None] | None:
    """The text that takes the place of an encoded passage, and its step; None if the passage stays."""
    if kind == "percent":
        return _text(bytes.fromhex(run.replace("%", ""))), (1, 3)
    if kind == "escape":
        codes = [int(m[1] or m[2] or m[4], 16) if not m[3] else int(m[3]) for m in ONE_ESCAPE.finditer(run)]
        text = "".join(chr(c) if c < 0x110000 else "�" for c in codes)
        text = text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
        even = len(run) % len(codes) == 0 and text.isascii() and len(text) == len(codes)
        return text, (1, len(run) // len(codes)) if even else None
    texts = _base64_texts(run)
    first = next(texts)
    return first if first[0] and _readable(first[0]) and next(texts, None) is None else None


def _lines(run: str) -> list[tuple[int, int]]:
    """For each line of an encoded passage, the encoded characters and all characters before it."""
    if "\n" not in run:
        return [(0, 0)]
    lines, before = [], 0
    for m in BASE64_PART.finditer(run):
        lines.append((before, m.start()))
        before += len(m[0])
    return lines


def _runs(m: re.Match) -> list[tuple[int, int]]:
    """The places of an encoded passage: the whole, then its lines, which may be passages of their own."""
    whole = m.span()
    if m.lastgroup != "base64" or "\n" not in m[0]:
        return [whole]
    return [whole, *(line.span() for line in BASE64_LINE.finditer(m.string, *whole))]


def _begins(run: str) -> list[int]:
    """Where base64 may begin in a passage that looks like it."""
    return sorted({0, 1, 2, 3} | {m.start() for m in PACKED.finditer(run)})


def _peel(text: str) -> tuple[str, list[Piece], list[tuple[int, int]]]:
    """The text with its encoded passages decoded once, those passages, and the places of base64 that stays."""
    parts, pieces, stays, at, size = [], [], [], 0, 0
    escaped = "%" in text or "\\" in text or "&#" in text
    for m in (ENCODED if escaped else ONLY_BASE64).finditer(text):
        for start, end in _runs(m):
            if start < at:
                continue
            if decoded := _decode(m.lastgroup, text[start:end]):
                size += start - at
                parts += [text[at:start], decoded[0]]
                pieces.append(Piece(size, size + len(decoded[0]), start, end, *decoded, _lines(text[start:end])))
                at, size = end, size + len(decoded[0])
            else:
                stays.append((start, end))
    return "".join([*parts, text[at:]]), pieces, stays


def _source(pieces: list[Piece], start: int, end: int) -> tuple[int, int]:
    """The place in the old layer of a span in the new one."""
    def place(at: int, last: bool) -> int:
        i = bisect_right(pieces, at, key=lambda p: p.start) - 1
        if i < 0:
            return at + last
        p = pieces[i]
        if at >= p.end:
            return at - p.end + p.source_end + last
        if not p.step:
            return p.source_end if last else p.source_start
        many, taken = p.step
        byte = at - p.start if p.text.isascii() else len(p.text[:at - p.start + last].encode("utf-8", "surrogateescape")) - last
        encoded = (byte // many + last) * taken - last
        before, skipped = p.lines[bisect_right(p.lines, encoded, key=lambda x: x[0]) - 1]
        return min(p.source_start + skipped + encoded - before + last, p.source_end)

    return place(start, False), place(end - 1, True)


def _uncovered(known: list[tuple[int, int, int]], more: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of ``more`` that lie in no other span of their kind."""
    out, reach = [], [-1] * len(KINDS)
    for start, back, new, kind in sorted([(a, -b, False, k) for a, k, b in known] + [(a, -b, True, k) for a, k, b in more]):
        if new and -back > reach[kind]:
            out.append((start, kind, -back))
        reach[kind] = max(reach[kind], -back)
    return out


def _hidden(text: str, above: frozenset[bytes] = frozenset()) -> Iterator[list[tuple[int, int, int]]]:
    """Spans of the secrets in encoded passages, for each text that is decoded.  ``above`` has the digests
    of the texts that this one comes from, to end where a text holds itself."""
    seen, layers, layer = set(above), [], text

    def placed(spans, layers):
        for start, kind, end in spans:
            for pieces in reversed(layers):
                start, end = _source(pieces, start, end)
            yield start, kind, end

    while True:
        deeper, pieces, stays = _peel(layer)
        digest = sha256(layer.encode("utf-8", "surrogatepass")).digest() if pieces or stays else None
        if not digest or digest in seen:
            return
        seen.add(digest)
        for start, end in ((a + at, b) for a, b in stays for at in _begins(layer[a:b])):
            for inner, step in _base64_texts(layer[start:end]):
                for spans in chain([scan(inner)], _hidden(inner, frozenset(seen))):
                    if spans:
                        piece = Piece(0, len(inner), start, end, inner, step, _lines(layer[start:end]))
                        yield list(placed(spans, [*layers, [piece]]))
        if not pieces:
            return
        layers.append(pieces)
        layer = deeper
        yield list(placed(scan(layer), layers))


def find_secrets(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, kind number, end) that stand openly in a text, and those with the
    ones hidden in encoded passages.  A hidden span inside a known one of its kind is left out."""
    base = scan(text or "")
    hidden = {span for spans in _hidden(text or "") for span in spans}
    return base, sorted(base + _uncovered(base, list(hidden)))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the openly standing
    spans) and spans (all of them), as kind:start:end in code points joined by commas.

    Null texts are empty; extra columns are ignored; repeated rows give repeated results.
    """
    def run(batches):
        for batch in batches:
            rows = [find_secrets(t.as_py()) for t in batch.column(1)]
            counts = [pa.array([sum(s[1] == k for s in base) for base, _ in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([sha256(_listed(base).encode()).hexdigest() for base, _ in rows], pa.string()),
                 pa.array([_listed(spans) for _, spans in rows], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret, hidden ones included, replaced by ``mark``."""
    spans = find_secrets(text)[1] if text else []
    parts, at = [], 0
    for start, _, end in spans:
        if end > at:
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*parts, text[at:]]) if spans else text


def redacted(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, every secret in ``text`` replaced; null texts stay null."""
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = pa.array([redact(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1:]], schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)

"""Find secrets in whole texts: keyword prefilter, anchored patterns near its hits, checksum validation.

One Aho-Corasick pass over a batch of texts finds every keyword that can
begin a secret; the patterns are then matched only where a keyword stands.
Runs of hexadecimal digits have no keyword: every fourth byte is looked at,
and only where four such bytes in a row are digits is the run measured.
GitHub and npm tokens end in a checksum of their random part; only tokens
whose checksum holds are reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.grouping import small_batches

#: Kinds of secrets in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_GITHUB = re.compile(rb"gh[opusr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_NPM = re.compile(rb"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(random_part: bytes) -> bytes:
    """The six base-62 digits of the CRC-32 that end a GitHub or npm token."""
    value, digits = zlib.crc32(random_part), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(_DIGITS[digit])
    return bytes(digits[::-1])


# Kind, pattern, and whether a match counts; a match that doesn't still uses up its text.
_PATTERNS = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (_ACCESS, lambda m: len(m[0]) >= 18),
    "github": (_GITHUB, lambda m: checksum(m[1]) == m[2]),
    "npm": (_NPM, lambda m: checksum(m[1]) == m[2]),
}
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "github": ("gho_", "ghp_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_SHORTEST_HEX = 16
_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def find_spans(data: bytes, ends: np.ndarray, words: ahocorasick.Automaton) -> list[tuple[int, int, int, str]]:
    """Secrets in joined UTF-8 texts, the n-th of which ends at ``ends[n]``: (text, start, end, kind), in byte offsets of ``data``."""
    found: list[tuple[int, int, int, str]] = []
    free = dict.fromkeys(KINDS, 0)  # by kind, where the last match ended
    starts = np.concatenate([[0], ends[:-1]])

    def text_at(position: int) -> int:
        return int(np.searchsorted(ends, position, side="right"))

    # Latin-1 keeps one character per byte, so positions are byte offsets; bytes.lower() changes A to Z only.
    for last, (kind, length) in words.iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start < free[kind]:
            continue
        pattern, counts = _PATTERNS[kind]
        text = text_at(start)
        if match := pattern.match(data, start, int(ends[text])):
            free[kind] = match.end()
            if counts(match):
                found.append((text, start, match.end(), kind))

    near = _IS_HEX[np.frombuffer(data, "u1")[::4]]
    for start in (np.flatnonzero(near[:-3] & near[1:-2] & near[2:-1] & near[3:]) * 4).tolist():
        if start < free["hex"]:
            continue
        text = text_at(start)
        while start > starts[text] and _IS_HEX[data[start - 1]]:  # at most three steps
            start -= 1
        end = _HEX.match(data, start, int(ends[text])).end()
        free["hex"] = end
        if end - start >= _SHORTEST_HEX:
            found.append((text, start, end, "hex"))
    return sorted(found, key=lambda s: (s[0], s[1], KINDS.index(s[3])))


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The batch's texts as one byte string, and where each ends; a NULL text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, texts.offset * 8)
    content = texts.buffers()[2]
    return (content.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes() if content else b""), offsets[1:] - offsets[0]


def _by_text(texts: pa.Array, words: ahocorasick.Automaton) -> Iterator[tuple[int, bytes, list[tuple[int, int, str]]]]:
    """For each text with secrets: its place in the batch, its bytes, and its spans in byte offsets."""
    data, ends = _joined(texts)
    spans: dict[int, list[tuple[int, int, str]]] = {}
    for text, start, end, kind in find_spans(data, ends, words):
        spans.setdefault(text, []).append((start, end, kind))
    for text, own in spans.items():
        begin = int(ends[text - 1]) if text else 0
        yield text, data[begin:int(ends[text])], [(a - begin, b - begin, kind) for a, b, kind in own]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Each document's doc_id and ``secrets``: kind, start and end (exclusive) in code points, by start, then kind.

    An empty or NULL text has none. Rows without a doc_id, or that repeat one, each keep their own row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _automaton()
        for batch in small_batches(batches):
            secrets: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, data, spans in _by_text(batch.column(1), words):
                start = done = 0
                for a, b, kind in spans:
                    start += len(data[done:a].decode("utf-8", "replace"))  # code points since the last secret's start
                    done = a
                    secrets[text].append({"kind": kind, "start": start, "end": start + b - a})  # secrets are ASCII
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, kinds)], ["doc_id", "secrets"])

    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace each secret in ``text`` by ``mark``; overlapping secrets share one mark. All else stays as it is, NULL texts too."""
    place = documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _automaton()
        for batch in small_batches(batches):
            changed: dict[int, str] = {}
            for text, data, spans in _by_text(batch.column(place), words):
                parts, done = [], 0
                for a, b, _ in spans:
                    if a >= done:
                        parts += [data[done:a], mark.encode()]
                    done = max(done, b)
                changed[text] = b"".join([*parts, data[done:]]).decode("utf-8", "replace")
            if changed:
                texts = batch.column(place).to_pylist()
                for text, new in changed.items():
                    texts[text] = new
                columns = batch.columns
                columns[place] = pa.array(texts, batch.column(place).type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch

    return documents.mapInArrow(redact, documents.schema)

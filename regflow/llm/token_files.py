"""Store token ids in binary files with Simple-8b coding, in order of their documents.

A file is a sequence of records, each ending in a line feed that readers skip
by length. A record holds whole documents, about a million ids:

* header: ``TIDS`` and five unsigned 32-bit counts: documents, ids, words, blocks, escapes;
* per document: one byte telling whether it has a doc_id, the doc_id (signed 64 bits), its id count (unsigned 64 bits);
* per block of 1,024 ids: the position of its first word (unsigned 32 bits), so a reader can start at any block;
* the words (unsigned 64 bits): the top 4 bits select how many ids of which width fill the other 60;
* escapes (unsigned 64 bits): ids too wide for a word, which then holds their place in this list.

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.grouping import small_batches
from regflow.llm.tables import stored
from regflow.llm.token_ids import encoder_for

MAGIC, HEADER = b"TIDS", struct.Struct("<4s5I")
BLOCK_IDS = 1024
# Ids in a word by selector; each is 60 // count bits wide. Selector 14 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], "i8")
ESCAPE = 14
RECORD_IDS = 1 << 20
RECORDS_PER_FILE = 16


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, the selector of the word that starts there and holds the most ids of its block."""
    bits = np.maximum(np.frexp(ids.astype("f8"))[1], 1).astype("u1")
    n = len(bits)
    widest = {1: bits}  # largest width among the next so many ids
    span = 1
    while span < 32:
        half = widest[span]
        widest[2 * span] = np.maximum(half, np.concatenate([half[span:], np.full(min(span, n), 255, "u1")]))
        span *= 2
    left = (BLOCK_IDS - np.arange(n) % BLOCK_IDS).astype("i4")
    chosen = np.where(bits > 60, ESCAPE, ESCAPE - 1).astype("u1")
    for selector in range(ESCAPE - 2, -1, -1):
        count = int(COUNTS[selector])
        span = 1 << (count.bit_length() - 1)
        if span > n:
            break
        ahead = widest[span]
        if count > span:
            shift = count - span
            ahead = np.maximum(ahead, np.concatenate([ahead[shift:], np.full(min(shift, n), 255, "u1")]))
        chosen[(ahead <= 60 // count) & (left >= count)] = selector
    return chosen


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and escapes of an id array."""
    ids = np.ascontiguousarray(ids, "u8")
    if not len(ids):
        return np.empty(0, "u8"), np.empty(0, "u4"), np.empty(0, "u8")
    selectors = _selectors(ids)
    steps = COUNTS[selectors]
    begins = np.zeros(len(ids), bool)
    cursor = np.arange(0, len(ids), BLOCK_IDS)
    ends = np.minimum(cursor + BLOCK_IDS, len(ids))
    while len(cursor):  # all blocks advance by one word at a time
        begins[cursor] = True
        cursor = cursor + steps[cursor]
        going = cursor < ends
        cursor, ends = cursor[going], ends[going]
    starts = np.flatnonzero(begins)
    kinds = selectors[starts]
    words = kinds.astype("u8") << np.uint64(60)
    for selector in np.unique(kinds):
        at = np.flatnonzero(kinds == selector)
        if selector == ESCAPE:
            words[at] |= np.arange(len(at), dtype="u8")
            continue
        count = int(COUNTS[selector])
        for k in range(count):
            words[at] |= ids[starts[at] + k] << np.uint64(k * (60 // count))
    offsets = np.searchsorted(starts, np.arange(0, len(ids), BLOCK_IDS)).astype("u4")
    return words, offsets, ids[starts[kinds == ESCAPE]]


def decode_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that :func:`encode_ids` packed."""
    kinds = (words >> np.uint64(60)).astype("i8")
    ends = np.cumsum(COUNTS[kinds])
    ids = np.empty(int(ends[-1]) if len(ends) else 0, "u8")
    starts = ends - COUNTS[kinds]
    for selector in np.unique(kinds):
        at = np.flatnonzero(kinds == selector)
        if selector == ESCAPE:
            ids[starts[at]] = escapes[(words[at] & np.uint64((1 << 60) - 1)).astype("i8")]
            continue
        count = int(COUNTS[selector])
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count):
            ids[starts[at] + k] = (words[at] >> np.uint64(k * (60 // count))) & mask
    return ids


def pack_record(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    words, offsets, escapes = encode_ids(ids)
    return b"".join([
        HEADER.pack(MAGIC, len(doc_ids), len(ids), len(words), len(offsets), len(escapes)),
        np.array([d is not None for d in doc_ids], "u1").tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array(lengths, "<u8").tobytes(),
        offsets.astype("<u4").tobytes(), words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes(),
    ])


def read_records(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Each record's doc_ids, id counts and ids."""
    at = 0
    while at < len(content):
        magic, docs, _, words, blocks, escapes = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no token record at byte {at}")
        at += HEADER.size
        parts = []
        for kind, count in (("u1", docs), ("<i8", docs), ("<u8", docs), ("<u4", blocks), ("<u8", words), ("<u8", escapes)):
            parts.append(np.frombuffer(content, kind, count, at))
            at += parts[-1].nbytes
        present, doc_ids, lengths, _, packed, wide = parts
        yield [int(d) if p else None for p, d in zip(present, doc_ids)], lengths.astype("i8"), decode_ids(packed, wide)
        at += 1  # the line feed


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode each document's whole text, append ``end_id``, and write the ids below ``path`` in ascending doc_id order.

    A NULL text counts as empty; documents without a doc_id come first. Each
    task writes its own range of documents, so file order is document order.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as the vocabulary
    end = np.array([end_id], "<u4").tobytes()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer.value)
        doc_ids, parts, held = [], [], 0

        def record() -> pa.RecordBatch:
            packed = pack_record(doc_ids, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["record"])

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= RECORD_IDS:
                    yield record()
                    doc_ids, parts, held = [], [], 0
        if doc_ids:
            yield record()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts a string's bytes into the file as they are.
    ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, its ``ids`` (binary, unsigned 32 bits each), ``file``, and ``in_file``, the ids before it there."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for doc_ids, lengths, ids in read_records(content.as_py()):
                    ends = np.cumsum(lengths)
                    starts = ends - lengths
                    narrow = ids.astype("<u4")
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, pa.int64()),
                        pa.array([narrow[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        pa.array([name.as_py()] * len(doc_ids)), pa.array(before + starts, pa.int64()),
                    ], ["doc_id", "ids", "file", "in_file"])
                    before += len(ids)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(documents, "doc_id long, ids binary, file string, in_file long")


def token_positions(documents: DataFrame) -> DataFrame:
    """Digest of :func:`read_token_files`: doc_id, start (ids of all documents before), n_tokens and ids_crc32."""
    # The ids are read and decoded once; their digest has one short row per document.
    digests = stored(documents.select(
        "doc_id", "file", "in_file", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    ), "token_digests")
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")  # one row per file
    in_order = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = digests.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before")
    )
    return digests.join(totals, "file").select("doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")

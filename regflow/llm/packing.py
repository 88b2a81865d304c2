"""Pack token sequences by bulk-synchronous best fit.

Documents (pieces of at most ``capacity`` tokens) and the gaps left in open
sequences are both kept sorted by size. In each round the longest documents
still waiting go to their successors, the smallest gaps that hold them;
documents that want the same gap are served by rank, the gaps shrink, and the
next round begins. Documents that no gap holds open new sequences.

Documents of one length are interchangeable, and so are gaps of one size, so
the sorted lists are kept as runs: there are at most ``capacity`` lengths,
however many documents there are. A round matches whole runs, and its outcome
("the documents of length L ranked a to b go k each to sequences s onward")
is one row of a small plan. Documents are ranked within their length, and
find their sequence in the plan, in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.grouping import small_batches
from regflow.llm.tables import stored
from regflow.llm.token_ids import encoder_for
from regflow.operators.ranking import number_rows


def cut_documents(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts (NULL counts as empty), append ``end_id``, and cut those longer than ``capacity``.

    The first piece of a cut document takes the remainder, all others are
    full. Returns doc_id, piece, start, length and the piece's ``ids``
    (binary, little-endian, unsigned 32 bits each).
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as the vocabulary
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer.value)
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids += end
                total = len(ids) // 4
                begins = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(begins, [*begins[1:], total])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a:4 * b]))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names) if rows else (
                pa.RecordBatch.from_arrays([pa.array([], k) for k in kinds], names))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match runs of equal documents with runs of equal gaps, longest documents first.

    ``counts`` says how many documents have each length. Each row of the
    result is (length, first rank, documents per sequence, first sequence,
    offset): from that rank on, ranks counted from 0, so many documents of
    the length go to each following sequence, the first at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of (first sequence, sequences)
    sizes: list[int] = []
    plan: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def leave(size: int, first: int, sequences: int) -> None:
        if size and sequences:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, sequences))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            successor = bisect_left(sizes, length)
            if successor < len(sizes):
                size = sizes[successor]
                first, sequences = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[successor]
            else:
                size, first, sequences = capacity, opened, -(-waiting // (capacity // length))
                opened += sequences
            each = size // length
            full, rest = min(sequences, waiting // each), 0
            if full < sequences:
                rest = waiting - full * each
            plan.append((length, rank, each, first, capacity - size))
            leave(size - each * length, first, full)
            if rest:
                leave(size - rest * length, first + full, 1)
            used = full + bool(rest)
            leave(size, first + used, sequences - used)
            rank += full * each + rest
            waiting -= full * each + rest
    return np.array(plan, "i8").reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Every piece gets a place, no two overlap, and a sequence has no gaps
    before its last piece. ``pieces`` is stored once with its ranks.
    """
    ranked = number_rows(pieces, ["doc_id", "piece"], partition_by=["length"], name="rank")
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}, found {min(counts)} to {max(counts)}")
    plan = match_runs(counts, capacity)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    plan = plan[order]
    first_row = {int(length): int(i) for i, length in reversed(list(enumerate(plan[:, 0])))}
    last_row = {int(length): i + 1 for i, length in enumerate(plan[:, 0])}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy() - 1
            sequences, offsets = np.empty(len(ranks), "i8"), np.empty(len(ranks), "i8")
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                rows = plan[first_row[int(length)]:last_row[int(length)]]
                _, start, each, first, offset = rows[np.searchsorted(rows[:, 1], ranks[at], side="right") - 1].T
                nth = ranks[at] - start
                sequences[at] = first + nth // each
                offsets[at] = offset + nth % each * length
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequences), pa.array(offsets)], [*names, "sequence_id", "offset"])

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece with its token ``ids``, its sequence and its offset there.

    A sequence is the ids of its pieces in order of ``offset``.
    """
    cut = cut_documents(documents, tokenizer_json, capacity, end_id).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(cut, "token_pieces", compression="zstd")
    # Pieces are ranked and placed without their ids, which then move once.
    return pack(pieces.drop("ids"), capacity).join(pieces.select("row", "ids"), "row").drop("row")

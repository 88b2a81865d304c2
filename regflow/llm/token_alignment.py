"""Align the tokens of two tokenizers over whole texts, and count which token ids stand for the same bytes.

A is a byte-level BPE tokenizer and B a SentencePiece model, which puts a
blank before each text; A gets the text with that blank, so both cover the
same bytes. Where a token of each ends at the same byte, a group ends. Every A
token of a group is linked with every B token of it.

Ids are counted by spilling and merging:

1. Tasks encode texts and collect (A id, B id, document) records. A full
   buffer is sorted, partitioned by a digit of the A id and written as runs
   compressed with zstd.
2. The runs' pairs, without their documents, are merged through a heap. As the
   order is by A id first, an id's highest count is known when the id ends.
3. Each run then meets the totals of its partition and hands every document
   what its links add up to.

The documents of a frequent id never meet in one task: only its pairs do,
of which there are at most as many as B has tokens.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regflow.llm.grouping import group_bounds, small_batches, whole_groups
from regflow.llm.tables import stored

#: Partitions of the runs, by the A id's lowest digit; a power of two.
PARTS = 32
_DIGIT = PARTS.bit_length() - 1
#: Records that a task sorts at a time, runs that one merge joins, and runs that one task gives its documents back.
RUN, FAN_IN, RUNS_A_TASK = 1 << 20, 512, 256
# A record is one number: A id (its lowest digit first), B id, document and number of links.
_ID, _PLACE, _LINKS = 18, 20, 8
_MOST_LINKS = (1 << _LINKS) - 1

# From a blank after another character up to the next such blank; neither tokenizer has a token across it.
# White space at the end of a text stays with the last word.
_PIECE = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")


def byte_level_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: visible ones as they are, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes pieces of texts with both tokenizers and remembers the groups and links of up to ``cached_pieces`` of them."""

    def __init__(self, tokenizer_json: str, piece_model: bytes, cached_pieces: int = 1 << 18):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True  # their strings in a text are plain text
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_level_alphabet()
        vocabulary = sorted((i, t) for t, i in self._a.get_vocab().items())
        self._a_bytes = [b""] * (vocabulary[-1][0] + 1)
        for i, token in vocabulary:
            self._a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        if max(len(self._a_bytes), len(self._b_bytes)) > 1 << _ID:
            raise ValueError(f"vocabularies may have at most {1 << _ID} tokens")
        self._a_sizes, self._b_sizes = (np.array(list(map(len, b)), "i8") for b in (self._a_bytes, self._b_bytes))
        self._cuts = not any(re.search("[^▁]▁", p) for p in pieces)
        self._cached_pieces = cached_pieces
        self._numbers: dict[str, int] = {}
        self._groups: list[str] = []
        self._facts = np.empty((0, 4), "i8")  # A tokens, B tokens, groups and links of each piece; -1 if its bytes differ
        self._starts = np.zeros(1, "i8")
        self._pairs, self._links = np.empty(0, "u8"), np.empty(0, "i8")

    def _forget_latest(self) -> None:
        """Keep the first pieces, up to the cache's size: frequent pieces come early."""
        kept = self._cached_pieces
        if len(self._groups) > kept:
            for _ in range(len(self._groups) - kept):
                self._numbers.popitem()
            del self._groups[kept:]
            self._facts, self._starts = self._facts[:kept], self._starts[:kept + 1]
            self._pairs, self._links = self._pairs[:self._starts[-1]], self._links[:self._starts[-1]]

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, all at once."""
        a = [e.ids for e in map(lambda p: self._a.encode(p, add_special_tokens=False), pieces)]
        b = self._b.encode([p[1:] for p in pieces], num_threads=1)
        texts = [p.encode("utf-8", "surrogatepass") for p in pieces]
        same = np.array([b"".join(map(self._a_bytes.__getitem__, x)) == t == b"".join(map(self._b_bytes.__getitem__, y))
                         for x, y, t in zip(a, b, texts)])
        a, b = ([x if ok else [] for x, ok in zip(ids, same)] for ids in (a, b))
        counts = [np.array(list(map(len, ids)), "i8") for ids in (a, b)]
        a, b = (np.fromiter(chain.from_iterable(ids), "i8", int(n.sum())) for ids, n in zip((a, b), counts))

        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_many, b_many = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        sizes = np.array([len(t) if ok else 0 for t, ok in zip(texts, same)], "i8")
        piece_of_group = np.searchsorted(np.cumsum(sizes), ends)
        n_groups = np.bincount(piece_of_group, minlength=len(pieces))
        n_links = np.bincount(piece_of_group, a_many * b_many, len(pieces)).astype("i8")

        # The groups as text: in each group its A ids, then its B ids, with what follows each id.
        a_last, b_last = np.cumsum(a_many) - 1, np.cumsum(b_many) - 1
        ids, marks = np.empty(len(a) + len(b), "i8"), np.zeros(len(a) + len(b), "i8")
        a_place = np.arange(len(a)) + (np.cumsum(b_many) - b_many)[a_group]
        b_place = np.arange(len(b)) + np.cumsum(a_many)[b_group]
        ids[a_place], ids[b_place] = a, b
        marks[a_place[a_last]], marks[b_place[b_last]] = 1, 2
        written = [f"{i}{',|;'[m]}" for i, m in zip(ids.tolist(), marks.tolist())]
        cuts = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        self._groups += ["".join(written[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]

        # The distinct pairs of each group with their numbers of links, then of each piece.
        a_kinds, a_times = np.unique((a_group << _ID) + a, return_counts=True)
        b_kinds, b_times = np.unique((b_group << _ID) + b, return_counts=True)
        b_kinds_of = np.bincount(b_kinds >> _ID, minlength=len(ends))
        partners = b_kinds_of[a_kinds >> _ID]
        first = (np.cumsum(b_kinds_of) - b_kinds_of)[a_kinds >> _ID]
        mine = np.repeat(np.arange(len(a_kinds)), partners)
        theirs = np.arange(len(mine)) - np.repeat(np.cumsum(partners) - partners, partners) + first[mine]
        id_mask = (1 << _ID) - 1
        a_id = a_kinds[mine] & id_mask
        pair = ((((a_id % PARTS) << (_ID - _DIGIT)) + a_id // PARTS) << _ID) + (b_kinds[theirs] & id_mask)
        piece = piece_of_group[a_kinds[mine] >> _ID]
        order = np.lexsort((pair, piece))
        piece, pair, times = piece[order], pair[order], (a_times[mine] * b_times[theirs])[order]
        new = np.flatnonzero(np.diff(piece, prepend=-1) | np.diff(pair, prepend=-1))
        self._pairs = np.append(self._pairs, pair[new].astype("u8"))
        self._links = np.append(self._links, np.add.reduceat(times, new) if len(new) else times)
        per_piece = np.bincount(piece[new], minlength=len(pieces))
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(per_piece))
        facts = np.stack([*counts, n_groups, n_links], 1)
        facts[~same] = -1
        self._facts = np.concatenate([self._facts, facts])

    def align(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's groups and facts (A tokens, B tokens, groups, links), and the records of all texts, unsorted."""
        self._forget_latest()
        pieces = [(_PIECE.findall(" " + t) if self._cuts else [" " + t]) if t else [] for t in texts]
        new = [p for p in dict.fromkeys(chain.from_iterable(pieces)) if p not in self._numbers]
        if new:
            self._numbers.update(zip(new, range(len(self._groups), len(self._groups) + len(new))))
            self._learn(new)
        sizes = list(map(len, pieces))
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(pieces)), "i8", sum(sizes))
        of_text = np.repeat(np.arange(len(texts)), sizes)
        facts = self._facts[numbers]
        differ = np.zeros(len(texts), bool)
        differ[of_text[facts[:, 0] < 0]] = True
        sums = np.stack([np.bincount(of_text, column, len(texts)) for column in facts.T], 1).astype("i8").reshape(-1, 4)
        sums[differ] = 0
        groups = ["" if bad else ";".join(map(self._groups.__getitem__, map(self._numbers.__getitem__, own)))
                  for own, bad in zip(pieces, differ.tolist())]

        kept = ~differ[of_text]
        kinds, times = np.unique((of_text[kept] << 32) + numbers[kept], return_counts=True)
        number = kinds & 0xFFFFFFFF
        many = self._starts[number + 1] - self._starts[number]
        at = np.arange(many.sum()) + np.repeat(self._starts[number] - np.cumsum(many) + many, many)
        links = np.repeat(times, many) * self._links[at]
        records = (self._pairs[at] << np.uint64(_PLACE + _LINKS)) | (np.repeat(kinds >> 32, many) << _LINKS).astype("u8")
        if (links > _MOST_LINKS).any():  # more links than fit one record take several
            whole = links // _MOST_LINKS
            more = np.repeat(records, whole) | np.uint64(_MOST_LINKS)
            links -= whole * _MOST_LINKS
            records = np.append((records | links.astype("u8"))[links > 0], more)
        else:
            records |= links.astype("u8")
        return groups, sums, records


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """This process's aligner, kept so that later tasks find its pieces aligned."""
    key = hash((tokenizer_json, piece_model))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(tokenizer_json, piece_model)
    return _ALIGNERS[key]


def _pack(*columns: np.ndarray) -> bytes:
    """Sorted keys as steps, then further columns, compressed."""
    steps = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    return zstandard.compress(b"".join([steps.tobytes(), *(c.tobytes() for c in columns[1:])]), 1)


def _unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    rows = len(raw) // sum(np.dtype(k).itemsize for k in kinds)
    columns, at = [], 0
    for kind in kinds:
        columns.append(np.frombuffer(raw, kind, rows, at))
        at += rows * np.dtype(kind).itemsize
    return [np.cumsum(columns[0], dtype=kinds[0]), *columns[1:]]


def _runs(records: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Partition, pairs (with their documents' number) and documents (with their links) of sorted, zstd-coded runs."""
    records.sort()
    key = records >> np.uint64(_LINKS)
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    links = np.add.reduceat(records & np.uint64(_MOST_LINKS), new).astype("u4")
    key = key[new]
    place, pair = (key & np.uint64((1 << _PLACE) - 1)).astype("u4"), key >> np.uint64(_PLACE)
    cuts = np.searchsorted(pair, np.arange(PARTS + 1, dtype="u8") << np.uint64(2 * _ID - _DIGIT)).tolist()
    for part, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            first = np.flatnonzero(np.append(True, pair[i + 1:j] != pair[i:j - 1]))
            documents = np.diff(first, append=j - i).astype("i8")
            yield part, _pack(pair[i:j][first], documents), _pack(place[i:j], links[i:j])


_COLUMNS = {
    "run": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups": pa.string(), "part": pa.int32(), "pairs": pa.binary(), "documents": pa.binary(),
}


def _batch(rows: int, **columns) -> pa.RecordBatch:
    arrays = [pa.array(columns[n], t) if n in columns else pa.nulls(rows, t) for n, t in _COLUMNS.items()]
    return pa.RecordBatch.from_arrays(arrays, list(_COLUMNS))


def spill_runs(documents: DataFrame, tokenizer_json: str, piece_model: bytes, groups: Column) -> DataFrame:
    """One row per document (``part`` is NULL) and one per run and partition, stored together, with ``groups`` as given."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, piece_model)
        run, place, held = TaskContext.get().partitionId() << 32, 0, []

        def spill() -> Iterator[pa.RecordBatch]:
            for part, pairs, own in _runs(np.concatenate(held)) if any(map(len, held)) else ():
                yield _batch(1, run=[run], part=[part], pairs=[pairs], documents=[own])

        for batch in small_batches(batches, 128):
            groups, facts, records = aligner.align(batch.column(1).to_pylist())
            if place + batch.num_rows > 1 << _PLACE or sum(map(len, held)) > RUN:
                yield from spill()
                run, place, held = run + 1, 0, []
            held.append(records + (np.uint64(place) << np.uint64(_LINKS)))
            yield _batch(
                batch.num_rows, run=np.full(batch.num_rows, run), place=np.arange(place, place + batch.num_rows), doc_id=batch.column(0),
                n_a=facts[:, 0], n_b=facts[:, 1], n_groups=facts[:, 2], n_links=facts[:, 3], groups=groups)
            place += batch.num_rows
        yield from spill()

    schema = ("run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "part int, pairs binary, documents binary")
    encoded = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
    return stored(encoded.withColumn("groups", F.when(F.col("part").isNull(), groups)), "token_runs", "zstd")


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]], step: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of sorted pairs through a heap, adding up equal pairs' counts.

    The heap holds each run's next pair. The run on top gives its next
    ``step`` pairs, the others all they have up to the last of these.
    """
    heap = [(int(pairs[0]), i, 0) for i, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    merged_pairs, merged_counts = [np.empty(0, "u8")], [np.empty(0, "i8")]
    while heap:
        _, i, at = heap[0]
        last = runs[i][0][min(at + step, len(runs[i][0])) - 1]
        taken = []
        while heap and heap[0][0] <= last:
            _, i, at = heap[0]
            pairs, counts = runs[i]
            end = int(np.searchsorted(pairs, last, "right"))
            taken.append((pairs[at:end], counts[at:end]))
            if end < len(pairs):
                heapq.heapreplace(heap, (int(pairs[end]), i, end))
            else:
                heapq.heappop(heap)
        pairs, counts = (np.concatenate(column) for column in zip(*taken))
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        merged_pairs.append(pairs[new])
        merged_counts.append(np.add.reduceat(counts.astype("i8"), new))
    return np.concatenate(merged_pairs), np.concatenate(merged_counts)


def pair_totals(runs: DataFrame) -> DataFrame:
    """Per partition one run of all its pairs, with the number of documents that link them: part, pairs.

    ``runs`` holds run, part and pairs. More than ``FAN_IN`` runs are merged in several rounds.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            for a, b in group_bounds(table, 2):
                merged = merge_counts([_unpack(p.as_py(), "u8", "i8") for p in table.column("pairs").slice(a, b - a)])
                key = [table.column(k).slice(a, 1).combine_chunks() for k in range(2)]
                yield pa.RecordBatch.from_arrays([*key, pa.array([_pack(*merged)], pa.binary())], ["part", "run", "pairs"])

    left = runs.select("run").distinct().count()
    while True:
        groups = -(-left // FAN_IN) or 1
        dealt = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("run"), "pairs")
        runs = stored(dealt.repartition("part", "run").sortWithinPartitions("part", "run").mapInArrow(
            merge, "part int, run long, pairs binary"), "token_pairs")
        if groups == 1:
            return runs.select("part", "pairs")
        left = groups


def highest_of_first(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs have the highest count of their A id, ties included; ``pairs`` ascend."""
    first = np.flatnonzero(np.append(True, np.diff(pairs >> np.uint64(_ID)) != 0)) if len(pairs) else np.empty(0, int)
    most = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs))) if len(pairs) else counts
    return counts == most


def align_documents(documents: DataFrame, tokenizer_json: str, piece_model: bytes, groups: Column | None = None) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and ``groups``.

    ``groups`` writes each group as its A ids, ``|`` and its B ids, with
    commas between ids and ``;`` between groups. A pair's count is the number of
    documents that link it; ``n_best`` counts the links whose pair has the
    highest count of its A id, and ``count_sum`` adds up the counts of all links.
    An expression given as ``groups``, such as a digest of that column, takes
    its place before the rows are stored.

    Texts that are NULL, empty or not kept byte by byte by both tokenizers
    have zeros and no groups. Rows that repeat a doc_id, or have none, count
    as documents of their own. Other columns are not read.
    """
    table = spill_runs(documents, tokenizer_json, piece_model, F.col("groups") if groups is None else groups)
    runs = table.where("part IS NOT NULL")

    totals = pair_totals(runs.select("run", "part", "pairs"))

    # Totals go to every task that holds runs of their partition, ahead of the runs.
    tasks = runs.select("run").distinct().count() // RUNS_A_TASK + 1
    every_task = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long")))
    everywhere = totals.select(
        "part", every_task.alias("task"), F.lit(-1).cast("long").alias("run"), "pairs", F.lit(None).cast("binary").alias("documents"))
    dealt = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(tasks)).alias("task"), "run", "pairs", "documents")

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = best = None
        for batch in batches:
            for run, packed, own in zip(*(batch.column(k) for k in (2, 3, 4))):
                if run.as_py() < 0:
                    pairs, counts = _unpack(packed.as_py(), "u8", "i8")
                    best = highest_of_first(pairs, counts)
                    continue
                mine, many = _unpack(packed.as_py(), "u8", "i8")
                place, links = _unpack(own.as_py(), "u4", "u4")
                at = np.repeat(np.searchsorted(pairs, mine), many)
                sums, n_best = (np.bincount(place, weight[at] * links).astype("i8") for weight in (counts, best))
                hit = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hit), run.as_py())), pa.array(hit.astype("i4")), pa.array(n_best[hit]), pa.array(sums[hit])],
                    ["run", "place", "n_best", "count_sum"])

    shares = everywhere.unionByName(dealt).repartition("part", "task").sortWithinPartitions("part", "task", "run").mapInArrow(
        give_back, "run long, place int, n_best long, count_sum long")
    sums = shares.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = table.where("part IS NULL").join(sums, ["run", "place"], "left")
    zero = F.lit(0).cast("long")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                        F.coalesce("count_sum", zero).alias("count_sum"), "groups")

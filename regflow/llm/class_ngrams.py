"""Score whole texts with a class-based bigram model.

Each word belongs to one class. A text's probability is the product, over its
tokens, of moving from the last token's class to this one's and of this word
within its class. The classes come from exchange clustering: starting from
any partition, each element moves to the class that raises the training
text's likelihood most, until none does.

The start is a small table: the most frequent words are elements of their
own, all others move together with the words whose endings share a bucket.
From there every word of the corpus goes by its own neighbours. In each sweep
all frequent words choose their best class in parallel, as long as that raises
the likelihood; rarer words then choose theirs once. As a neighbour, a rarer
word counts with the class of its ending, as do words unseen in training.

A word's neighbours are counted once and kept in one row, of a length that the
number of frequent words bounds. So a sweep reads that table and shuffles nothing.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.grouping import group_bounds, small_batches, whole_groups
from regflow.llm.tables import stored

#: The end of a text, counted as a token; no word is empty.
END = b""
#: Most frequent words whose counts every task holds; elements that are single words; elements that are endings.
FREQUENT, SINGLE, ENDINGS = 1 << 17, 512, 512
ELEMENTS = SINGLE + ENDINGS
_FLUSH, _FLUSH_PAIRS, _PARTS, _FAN_IN = 400_000, 1 << 21, 128, 512
_ITEM = 20  # bits of a neighbour and its side


def tokens(data: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A to Z in lower case, and the end. bytes.split() cuts at blanks and tab to carriage return."""
    return [*data.lower().split(), END]


def split_batch(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct :func:`tokens` of a batch of texts, the place of every token among them in order, and each text's number of tokens."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().dictionary_encode()
    known = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    place, text = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    if END in known:  # white space at a text's start or end leaves an empty string there
        kept = place != known.index(END)
        place, text = place[kept], text[kept]
    else:
        known.append(END)
    sizes = np.bincount(text, minlength=len(texts))
    return known, np.insert(place, np.cumsum(sizes), known.index(END)), sizes + 1


class _Codes(dict):
    """Codes of frequent words from 0 up; any other word's is -1 minus the number of its ending."""

    def __missing__(self, word: bytes) -> int:
        return -1 - zlib.crc32(word[-3:]) % ENDINGS


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all whole texts, the end of a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

        for batch in small_batches(batches, 4096):
            words, place, _ = split_batch(batch.column(0))
            for word, n in zip(words, np.bincount(place, minlength=len(words)).tolist()):
                if n:
                    counts[word] += n
            if len(counts) > _FLUSH:
                yield rows()
                counts.clear()
        yield rows()

    return documents.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class _Pairs:
    """Words with their neighbours: sorted ``keys`` (a word's number, then the item), ``counts``, and the rarer ``words``, numbered from FREQUENT on."""

    keys: np.ndarray
    counts: np.ndarray
    words: list[bytes]

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray, words: list[bytes]) -> _Pairs:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        return cls(keys[new], np.add.reduceat(counts[order], new) if len(new) else counts, words)

    def pack(self) -> bytes:
        names = b" ".join(self.words)
        head = np.array([len(self.keys), len(names)], "i8").tobytes()
        return zstandard.compress(head + names + np.diff(self.keys, prepend=0).tobytes() + self.counts.astype("i8").tobytes(), 3)

    @classmethod
    def unpack(cls, data: bytes) -> _Pairs:
        raw = zstandard.decompress(data)
        rows, length = np.frombuffer(raw, "i8", 2).tolist()
        steps, counts = (np.frombuffer(raw, "i8", rows, 16 + length + 8 * rows * k) for k in (0, 1))
        return cls(np.cumsum(steps), counts, raw[16:16 + length].split())

    def parts(self, count: int) -> Iterator[tuple[int, _Pairs]]:
        """The same by parts: a frequent word's number, or a rarer one's checksum, tells its part."""
        number = self.keys >> _ITEM
        of_rare = np.array([zlib.crc32(w) % count for w in self.words], "i8")
        rare = number >= FREQUENT
        part = number % count
        part[rare] = of_rare[number[rare] - FREQUENT]
        place = np.zeros(len(self.words), "i8")  # among its part's words
        by_part, by_word = (np.argsort(x.astype("u2"), kind="stable") for x in (part, of_rare))
        ends, word_ends = (np.cumsum(np.bincount(x, minlength=count)).tolist() for x in (part, of_rare))
        for p in range(count):
            own = by_part[ends[p - 1] if p else 0:ends[p]]
            if len(own):
                words = by_word[word_ends[p - 1] if p else 0:word_ends[p]]
                place[words] = np.arange(len(words))
                keys, moved = self.keys[own], rare[own]
                keys[moved] = ((FREQUENT + place[number[own][moved] - FREQUENT]) << _ITEM) + (keys[moved] & ((1 << _ITEM) - 1))
                yield p, _Pairs(keys, self.counts[own], [self.words[w] for w in words])

    @classmethod
    def merged(cls, runs: list[_Pairs]) -> _Pairs:
        words: dict[bytes, int] = {}
        keys = []
        for run in runs:
            numbers = np.array([words.setdefault(w, len(words)) for w in run.words], "i8")
            first = int(np.searchsorted(run.keys, FREQUENT << _ITEM))  # the rarer words come last
            rare = run.keys[first:]
            keys += [run.keys[:first], ((FREQUENT + numbers[(rare >> _ITEM) - FREQUENT]) << _ITEM) + (rare & ((1 << _ITEM) - 1))]
        return cls.summed(np.concatenate(keys), np.concatenate([r.counts for r in runs]), [*words])

    def rows(self, packed: bool, at_a_time: int = 256) -> Iterator[pa.RecordBatch]:
        """One row per word: id, word, items, counts."""
        number = self.keys >> _ITEM
        first = np.flatnonzero(np.diff(number, prepend=-1))
        for i in range(0, len(first), at_a_time):
            starts = first[i:i + at_a_time]
            end = first[i + at_a_time] if i + at_a_time < len(first) else len(number)
            own = number[starts]
            cuts = np.append(starts, end) - starts[0]
            items, counts = (self.keys[starts[0]:end] & ((1 << _ITEM) - 1)).astype("<i4"), self.counts[starts[0]:end].astype("<i8")
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(own < FREQUENT, own, -1).astype("i4")),
                pa.array([None if n < FREQUENT else self.words[n - FREQUENT] for n in own.tolist()], pa.binary()),
                *(pa.array([x[a:b].tobytes() for a, b in pairwise(cuts.tolist())], pa.binary()) if packed
                  else pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x)) for x in (items, counts))], ["id", "word", "items", "counts"])


def count_neighbours(documents: DataFrame, frequent: list[bytes], words_in_all: int, packed: bool = False) -> DataFrame:
    """One row per word: its number in ``frequent`` as ``id`` (else -1 and the ``word``), and its neighbours' ``items`` and ``counts``.

    Both are arrays or, if ``packed``, binary: little-endian numbers of 32 and 64 bits, which Spark passes on whole.

    An item is twice the neighbour's number, plus 1 if it comes before the
    word. Rarer words are numbered by their ending, after the frequent ones.
    The end of a text comes before its first word.

    Tasks sum what they can hold and send it on compressed, by parts of the
    vocabulary. ``words_in_all`` tells how many such runs there are: a part
    of more than ``_FAN_IN`` runs is merged in several rounds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, rare, held, size = _codes(frequent), {}, [], 0

        def runs() -> pa.RecordBatch:
            keys = np.concatenate(held or [np.empty(0, "i8")])
            packed = [(p, pairs.pack()) for p, pairs in _Pairs.summed(keys, np.ones(len(keys), "i8"), [*rare]).parts(_PARTS)]
            run = zlib.crc32(packed[0][1]) if packed else 0
            return pa.RecordBatch.from_arrays([
                pa.array([p for p, _ in packed], pa.int64()), pa.array([run] * len(packed), pa.int64()),
                pa.array([b for _, b in packed], pa.binary())], ["part", "run", "pairs"])

        for batch in small_batches(batches):
            words, place, _ = split_batch(batch.column(0))
            number = np.fromiter(map(code.__getitem__, words), "i8", len(words))
            item = np.where(number < 0, FREQUENT - 1 - number, number) * 2
            for i in np.flatnonzero(number < 0).tolist():
                number[i] = FREQUENT + rare.setdefault(words[i], len(rare))
            number, item = number[place], item[place]  # each text follows the end, number 0, of the one before
            held += [(np.append(0, number[:-1]) << _ITEM) + item, (number << _ITEM) + np.append(0, item[:-1]) + 1]
            size += 2 * len(place)
            if size > _FLUSH_PAIRS:
                yield runs()
                rare, held, size = {}, [], 0
        yield runs()

    def merge(last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, 2):
                for a, b in group_bounds(table, 2):
                    merged = _Pairs.merged([_Pairs.unpack(p.as_py()) for p in table.column("pairs").slice(a, b - a)])
                    if last:
                        yield from merged.rows(packed)
                    else:
                        key = [table.column(k).slice(a, 1).combine_chunks() for k in range(2)]
                        yield pa.RecordBatch.from_arrays([*key, pa.array([merged.pack()], pa.binary())], ["part", "run", "pairs"])
        return run

    kind = "part long, run long, pairs binary"
    table, left = documents.select("text").mapInArrow(count, kind), 2 * words_in_all // _FLUSH_PAIRS
    while True:
        left //= _FAN_IN
        dealt = table.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(left + 1))).repartition("part", "run").sortWithinPartitions("part", "run")
        if not left:
            kinds = "items binary, counts binary" if packed else "items array<int>, counts array<long>"
            return dealt.mapInArrow(merge(True), f"id int, word binary, {kinds}")
        table = dealt.mapInArrow(merge(False), kind)


def _neighbours_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items and counts of a batch of words (id, word, packed items and counts), and how many each word has."""
    items, counts = (np.frombuffer(b"".join(batch.column(k).to_pylist()), kind) for k, kind in ((2, "<i4"), (3, "<i8")))
    return items, counts, pc.binary_length(batch.column(2)).to_numpy() // 4


def _steps(moves: np.ndarray) -> np.ndarray:
    """Probability of moving from class to class. Rare moves lean on how frequent the class is anyway."""
    sizes = moves.sum(0) + 0.5
    return (moves + 20 * sizes / sizes.sum()) / (moves.sum(1, keepdims=True) + 20)


def _likelihood(moves: np.ndarray) -> float:
    """Log likelihood of the training text, but for a part that no class changes."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum()) for x, sign in ((moves, 1), (moves.sum(0), -1), (moves.sum(1), -1)))


@dataclass(frozen=True)
class _Classes:
    """The class of each frequent word, and of all others by their ending."""

    frequent: np.ndarray
    endings: np.ndarray
    classes: int

    def by_number(self) -> np.ndarray:
        """Classes of neighbours by their number."""
        of = np.zeros(FREQUENT + ENDINGS, "i8")
        of[:len(self.frequent)], of[FREQUENT:] = self.frequent, self.endings
        return of

    def of_words(self, batch: pa.RecordBatch) -> np.ndarray:
        """Classes of a batch of words (id, word)."""
        own = batch.column(0).to_numpy()
        endings = [0 if w is None else -1 - _Codes()[w] for w in batch.column(1).to_pylist()]
        return np.where(own >= 0, np.append(self.frequent, 0)[own], self.endings[endings])

    def contexts(self, batch: pa.RecordBatch) -> np.ndarray:
        """How often each word of a batch (id, word, items, counts) has each class after it, then each class before it."""
        of = self.by_number()
        items, counts, lengths = _neighbours_of(batch)
        row = np.repeat(np.arange(batch.num_rows), lengths)
        places = (row * 2 + (items & 1)) * self.classes + of[items >> 1]
        return np.bincount(places, counts, batch.num_rows * 2 * self.classes).reshape(batch.num_rows, -1)


def _moves(neighbours: DataFrame, own: _Classes, rare_only: bool = False) -> np.ndarray:
    """How often each class follows each, as the rows of frequent words tell it; or among rarer words only, from their rows.

    At most one row per pair of classes reaches the driver.
    """
    size = own.classes

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, of = np.zeros(size * size), own.by_number()
        for batch in small_batches(batches):
            items, counts, lengths = _neighbours_of(batch)
            mine = np.repeat(own.of_words(batch), lengths)
            theirs, before, rare = of[items >> 1], (items & 1).astype(bool), items >> 1 >= FREQUENT
            # Each pair of words is counted once: in the first word's row, or in the second's if only that is frequent.
            kept = ~before & rare if rare_only else ~before | rare
            cells = np.where(before, theirs * size + mine, mine * size + theirs)[kept]
            total += np.bincount(cells, counts[kept], size * size)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["cell", "n"])

    cells = neighbours.where("id < 0" if rare_only else "id >= 0").mapInArrow(add, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size * size)
    total[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return total.reshape(size, size)


def _best_classes(neighbours: DataFrame, own: _Classes, moves: np.ndarray, frequent: list[bytes]) -> DataFrame:
    """``id``, ``word`` and the ``class`` that suits each word's neighbours best."""
    steps = np.log(_steps(moves))
    worth, size = np.concatenate([steps.T, steps]), np.log(moves.sum(0) + 0.5)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            contexts, now, ids = own.contexts(batch), own.of_words(batch), batch.column(0).to_numpy()
            gain = contexts @ worth - contexts[:, len(moves):].sum(1)[:, None] * size
            gain[:, 0] = -np.inf  # the end of a text has its class for itself
            best = gain.argmax(1)
            row = np.arange(len(best))
            best = np.where((ids == 0) | (gain[row, best] <= gain[row, now] + 1e-9), now, best)
            words = [frequent[i] if i >= 0 else w for i, w in zip(ids.tolist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary()), pa.array(best, pa.int32())], ["id", "word", "class"])

    return neighbours.mapInArrow(choose, "id int, word binary, class int")


def choose_classes(neighbours: DataFrame, own: _Classes, frequent: list[bytes]) -> tuple[DataFrame, np.ndarray]:
    """Let every word choose its class by its neighbours, the frequent ones until that no longer raises the likelihood.

    Returns ``word`` and ``class`` of all words, and the moves between classes.
    """
    known, among_rare = neighbours.where("id >= 0"), _moves(neighbours, own, rare_only=True)
    moves = among_rare + _moves(neighbours, own)
    while True:
        chosen = _best_classes(known, own, moves, frequent).select("id", "class").toArrow()  # at most FREQUENT rows
        after = own.frequent.copy()
        after[chosen["id"].to_numpy()] = chosen["class"].to_numpy()
        next_own = _Classes(after, own.endings, own.classes)
        next_moves = among_rare + _moves(neighbours, next_own)
        if _likelihood(next_moves) <= _likelihood(moves) + 1e-6 * abs(_likelihood(moves)):
            break
        own, moves = next_own, next_moves
    rare = _best_classes(neighbours.where("id < 0"), own, moves, frequent)
    held = own.frequent

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([frequent[i] for i in ids], pa.binary()), pa.array(held[ids], pa.int32())], ["word", "class"])

    return known.select("id").mapInArrow(keep, "word binary, class int").unionByName(rare.select("word", "class")), moves


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of each element, given how often each follows each. Element 0, the end of a text, keeps class 0 for itself."""
    pairs = pairs.astype("f8")
    size = len(pairs)
    own = np.zeros(size, int)
    by_count = np.argsort(-pairs.sum(0)[1:], kind="stable") + 1
    own[by_count] = np.arange(size - 1) % (classes - 1) + 1
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    least = 1e-6 + 1e-12 * float(f(pairs.sum()))  # smaller gains may be rounding, and could go round in circles
    moved = 1
    while moved:
        moved = 0
        for e in by_count:
            after, before, same = pairs[e] @ member, pairs[:, e] @ member, pairs[e, e]
            a = own[e]
            after[a] -= same
            before[a] -= same
            if not (after.any() or before.any() or same):
                continue
            table[a] -= after
            table[:, a] -= before
            table[a, a] -= same
            # Wherever the element goes, its neighbours' classes keep their totals.
            diagonal, row, column = np.diag(table), table.sum(1) + before, table.sum(0) + after
            gain = (f(table + after) - f(table)).sum(1) + (f(table + before[:, None]) - f(table)).sum(0)
            gain += f(diagonal + after + before + same) + f(diagonal) - f(diagonal + after) - f(diagonal + before)
            gain -= f(row + after.sum() + same) - f(row) + f(column + before.sum() + same) - f(column)
            gain[0] = -np.inf
            b = int(np.argmax(gain)) if gain.max() > gain[a] + least else a
            table[b] += after
            table[:, b] += before
            table[b, b] += same
            if b != a:
                member[e, a], member[e, b], own[e] = 0, 1, b
                moved += 1
    return own


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs besides the counts of rarer words. Logarithms are to base 10."""

    frequent: list[bytes]
    log_counts: np.ndarray  # of the frequent words, each count plus 0.5
    classes: np.ndarray  # of the frequent words
    elements: np.ndarray  # class of each element; unseen words take their ending's
    steps: np.ndarray  # log probability of moving from class to class
    class_total: np.ndarray  # log of what a word's count is divided by in its class
    total: float  # the same over all words
    train_tokens: int


def _codes(frequent: list[bytes]) -> _Codes:
    return _Codes((word, i) for i, word in enumerate(frequent))


def learn_classes(documents: DataFrame, counts: DataFrame, classes: int = 64) -> tuple[ClassModel, DataFrame]:
    """Fit a model on whole texts; also returns word, count and class of all their words.

    ``counts`` is the stored result of :func:`count_words` over the same documents.
    """
    first = F.col("word") != F.lit(END)  # the end comes first
    top = counts.orderBy(first, F.desc("count"), "word").limit(FREQUENT).toArrow()
    frequent = top["word"].to_pylist() or [END]
    words_in_all = counts.agg(F.sum("count")).first()[0] or 0
    neighbours = stored(count_neighbours(documents, frequent, words_in_all, packed=True), "word_neighbours", "zstd")

    # Elements: the first words by themselves, all others by their ending.
    endings = SINGLE - 1 - np.array([_Codes()[w] for w in frequent], "i8")
    element = _Classes(np.where(np.arange(len(frequent)) < SINGLE, np.arange(len(frequent)), endings), np.arange(SINGLE, ELEMENTS), ELEMENTS)
    own = exchange(_moves(neighbours, element) + _moves(neighbours, element, rare_only=True), classes)
    chosen, moves = choose_classes(neighbours, _Classes(own[element.frequent], own[SINGLE:], classes), frequent)
    vocabulary = stored(counts.join(chosen, "word"), "vocabulary")
    kinds, sizes = np.zeros(classes), np.zeros(classes)
    for r in vocabulary.groupBy("class").agg(F.count("*").alias("kinds"), F.sum("count").alias("size")).collect():  # one row per class
        kinds[r["class"]], sizes[r["class"]] = r["kinds"], r["size"]
    known = vocabulary.orderBy(first, F.desc("count"), "word").limit(FREQUENT).toArrow()
    tokens_seen = int(sizes.sum())
    return ClassModel(
        known["word"].to_pylist() or [END], np.log10(np.array(known["count"].to_pylist() or [0], "f8") + 0.5),
        np.array(known["class"].to_pylist() or [0]), own, np.log10(_steps(moves)), np.log10(sizes + 0.5 * (kinds + 1)),
        float(np.log10(tokens_seen + 0.5 * (kinds.sum() + 1))), tokens_seen,
    ), vocabulary


def score_texts(documents: DataFrame, vocabulary: DataFrame, model: ClassModel) -> DataFrame:
    """Every document's doc_id, n_tokens, n_known, ``base_score`` (single words, add-half) and ``score`` (the model), log 10.

    A NULL or empty text is its end alone. Documents that share a doc_id are scored one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by FREQUENT and the number of classes

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        code = _codes(m.frequent)
        # Class by code; negative codes find their ending from the array's end.
        of = np.concatenate([m.classes, m.elements[SINGLE:][::-1]]).astype("<i4")
        for batch in small_batches(batches):
            words, place, sizes = split_batch(batch.column(2))
            codes = np.fromiter(map(code.__getitem__, words), "i8", len(words))[place]
            path, frequent, text = of[codes], codes >= 0, np.repeat(np.arange(len(sizes)), sizes)
            base = np.bincount(text[frequent], m.log_counts[codes[frequent]], len(sizes))
            known = np.bincount(text[frequent], minlength=len(sizes)) if m.train_tokens else np.zeros(len(sizes), "i8")
            starts = np.cumsum(sizes) - sizes
            whole = [path[a:a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist())]
            rows = batch.column(0).to_numpy()
            # The document's own row meets no word: words hold no blank.
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([b" %d" % r for r in rows], pa.binary()), pa.array(sizes), pa.array(known), pa.array(base),
                pa.array(whole, pa.binary()), pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int32())], names)
            rare = np.flatnonzero(~frequent)
            none = [pa.nulls(len(rare), k) for k in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[text[rare]]), none[0], pa.array([words[i] for i in place[rare].tolist()], pa.binary()), *none[1:],
                pa.array((rare - starts[text[rare]]).astype("i4")), pa.array(path[rare])], names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            scores = []
            ends = np.cumsum(batch.column(5).value_lengths().to_numpy()).tolist()
            places, found = (batch.column(k).flatten().to_numpy() for k in (5, 6))
            for base, whole, a, b in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), [0, *ends], ends):
                path = np.frombuffer(whole, "<i4").copy()
                path[places[a:b]] = found[a:b]
                scores.append(base + m.steps[np.append(0, path[:-1]), path].sum() - m.class_total[path].sum())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(scores, pa.float64())], ["doc_id", "n_tokens", "n_known", "base", "score"])

    names = ["row", "doc_id", "word", "n", "n_known", "base", "path", "place", "ending"]
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    parts = numbered.mapInArrow(look_up, "row long, doc_id long, word binary, n long, n_known long, base double, path binary, place int, ending int")
    whole = F.col("path").isNotNull()
    rare = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    placed = F.collect_list(F.when(~whole, F.struct("place", F.coalesce("class", "ending").alias("class"))))
    sums = parts.join(vocabulary, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n").alias("n_tokens"),
        F.sum(F.coalesce("n_known", (F.col("count") > 0).cast("long"), F.lit(0))).alias("n_known"),
        F.sum(F.coalesce("base", rare)).alias("base"), F.max("path").alias("path"), placed.alias("rare"),
    ).select("doc_id", "n_tokens", "n_known", "base", "path", F.col("rare.place").alias("places"), F.col("rare.class").alias("classes"))
    scored = sums.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * model.total).alias("base_score"), "score")


def score_with_classes(documents: DataFrame, learnable: Column, classes: int = 64) -> DataFrame:
    """Learn from the documents that meet ``learnable`` and score all; adds ``train_tokens``."""
    training = documents.where(learnable)
    counts = stored(count_words(training), "word_counts")
    model, vocabulary = learn_classes(training, counts, classes)
    return score_texts(documents, vocabulary, model).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))

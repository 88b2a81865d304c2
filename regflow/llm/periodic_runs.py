"""Find stretches of words that repeat with a fixed period, and collapse them.

A run is a stretch whose words equal those one period before, that no
neighbouring word extends, and that is long enough for its period, for which
the smallest one counts.

Words are compared along diagonals: the lag of a word is its distance to an
earlier occurrence, and as long as word after word has the same lag, the match
on that diagonal grows. A diagonal that ends long enough is a run. To keep the
diagonals sparse, a lag of 2**(k-1) < q <= 2**k is only taken from the latest
earlier occurrence of the word together with the 2**k - 1 words before it.
Inside a run of four periods that occurrence is exactly one smallest period
away (a nearer one would make the period smaller), so no run is lost and
each word opens at most one diagonal a level. Only words whose shorter
stretch occurs again go on to the next level; most texts end after a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.grouping import small_batches


def latest_earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the number of its key and the latest earlier place with an equal key, or -1."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    numbers, earlier = np.empty(len(keys), "i8"), np.empty(len(keys), "i8")
    numbers[order] = np.cumsum(new) - 1
    earlier[order] = np.where(new, -1, np.append(-1, order[:-1]))
    return numbers, earlier


def find_runs(words: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    ``words`` holds a number for each word. Texts may follow each other if no
    number occurs in two of them. ``least_periods`` is at least 4.
    """
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods may be missed")
    found = [np.empty((0, 3), "i8")]
    places, size = np.arange(len(words)), 1  # ends of the stretches of ``size`` words that occur more than once
    numbers = words.astype("i8")
    while len(places):
        numbers, earlier = latest_earlier(numbers)
        lag = np.where(earlier >= 0, places - places[earlier], 0)
        # The diagonals: places in succession with one lag.
        first = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
        steps, period = np.diff(first, append=len(places)), lag[first]
        length = steps + size - 1 + period
        run = (period > size // 2) & (period <= size) & (length >= np.maximum(least_length, least_periods * period))
        found.append(np.stack([places[first] - size + 1 - period, length, period], 1)[run])

        again = np.bincount(numbers)[numbers] > 1
        number_at = np.full(len(words), -1)
        number_at[places[again]] = numbers[again]
        ends = places[again]
        ends = ends[ends >= size]
        ends = ends[number_at[ends - size] >= 0]  # the first half must occur again too
        numbers = number_at[ends - size] * len(words) + number_at[ends]
        places, size = ends, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run after its first period."""
    change = np.zeros(count + 1, "i8")
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(documents: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` of each document.

    ``runs`` is an array of start (word number from 0), length and period, by
    start and period, with a length of at least ``least_length`` words and
    ``least_periods`` periods. ``collapsed`` is the text without the words that
    lie in a run after its first period, the others joined by one blank.

    Words are separated by blanks, tabs and line breaks, and compared exactly.
    Texts that are NULL or have no words give no runs and an empty text. Rows
    that repeat a doc_id, or have none, stay rows of their own. Other columns
    are not read.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            texts = [t.split() for t in batch.column(1).cast(pa.large_binary()).fill_null(b"").to_pylist()]
            starts = np.cumsum([0, *map(len, texts)])
            numbers, next_number = [], 0
            for words in texts:
                own: dict[bytes, int] = {}
                numbers += [own.setdefault(w, next_number + len(own)) for w in words]
                next_number += len(own)
            runs = find_runs(np.array(numbers, "i8"), least_length, least_periods)
            kept = ~repeated_words(runs, len(numbers))
            cuts = np.searchsorted(runs[:, 0], starts)
            runs[:, 0] -= np.repeat(starts[:-1], np.diff(cuts))
            fields = [pa.array(column) for column in runs.T]
            listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = [b" ".join(words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k])
                         for words, keep in zip(texts, np.split(kept, starts[1:-1]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, schema)

"""Work on whole groups of sorted rows inside Arrow tasks, and split groups too large for one task into pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def block_pairs(blocks: Column, key: Column) -> Column:
    """A row's pairs of blocks (i, j), i <= j, packed in a long; its own block is drawn from ``key``."""
    own = F.pmod(key, blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * (1 << 31) + F.greatest(own, other))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that work on their texts takes little memory at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of sorted batches as tables of whole groups; the first ``keys`` columns tell groups apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(k).to_numpy() for k in range(keys)])
        changes = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
        same = held and all(held[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in range(keys))
        cuts = [0, *([] if not len(changes) else [int(changes[-1])])]
        if held and not same:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes) and held:
            first = int(changes[0])
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held, cuts = [], [first, int(changes[-1])]
        if len(cuts) == 2 and cuts[1] > cuts[0]:
            yield pa.Table.from_batches([batch.slice(cuts[0], cuts[1] - cuts[0])])
        held.append(batch.slice(cuts[-1]))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: int) -> Iterator[tuple[int, int]]:
    marks = np.stack([table.column(k).to_numpy() for k in range(keys)])
    cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), table.num_rows])

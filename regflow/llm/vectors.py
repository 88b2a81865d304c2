"""Dealing vectors and queries into blocks that are compared with each other in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.grouping import group_bounds, whole_groups
from regflow.llm.tables import stored


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and ``vector`` (doubles) of the rows that have both, without NULL or non-finite components; equal rows once."""
    doubles = F.col(column).cast("array<double>")
    finite = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size(column) > 0) & finite)
    return stored(usable.select(F.col("vec_id").cast("long"), doubles.alias("vector")).distinct(), "usable_vectors")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def first_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors only the ``most`` with the smallest ids, in order of ids: no other can be among so many nearest."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], np.ascontiguousarray(rows[order])
    _, kind = np.unique(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel(), return_inverse=True)
    by_kind = np.argsort(kind, kind="stable")
    again = (np.diff(kind[by_kind], prepend=-1) == 0) & (np.diff(ids[by_kind], prepend=ids[:1]) == 0)
    by_kind = by_kind[~again]  # an id counts once
    ends = np.cumsum(np.bincount(kind[by_kind]))
    place = np.arange(len(by_kind)) - np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))
    kept = np.sort(by_kind[place < most])
    return ids[kept], rows[kept]


def best_rows(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places of each id's row with the highest score, in order of ids; ``ids`` ascend."""
    if (ids[1:] != ids[:-1]).all():
        return np.arange(len(ids))
    order = np.lexsort((-scores, ids))
    return order[np.append(True, ids[order][1:] != ids[order][:-1])]


def compare_blocks(candidates: DataFrame, queries: DataFrame, nearest: Callable, kind: str, k: int) -> DataFrame:
    """Each query's ``k`` best candidates over all blocks in which the two meet.

    Both tables hold key, blocks (together naming a pair of blocks), vec_id
    and vector. ``nearest(candidate ids, candidates, query ids, queries)``
    yields (query_id, vec_ids, scores) of one pair. A vec_id on several rows
    counts once, with its best score, and never as its own neighbour.
    """
    columns = ["key", "blocks", "query", "vec_id", "vector"]
    both = candidates.withColumn("query", F.lit(0)).select(columns).unionByName(queries.withColumn("query", F.lit(1)).select(columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            asks, ids = table.column("query").to_numpy(), table.column("vec_id").to_numpy()
            for a, b in group_bounds(table, 2):
                split = a + int(np.searchsorted(asks[a:b], 1))
                if split in (a, b):
                    continue
                rows = matrix(table.column("vector").slice(a, b - a))
                found = list(nearest(ids[a:split], rows[:split - a], ids[split:b], rows[split - a:]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]).astype("i8")),
                    pa.array(np.concatenate([v for _, v, _ in found])), pa.array(np.concatenate([s for _, _, s in found])),
                ], ["query_id", "vec_id", "score"])

    met = both.repartition("key", "blocks").sortWithinPartitions("key", "blocks", "query").mapInArrow(
        compare, f"query_id long, vec_id long, score {kind}")
    best = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def compare_all(candidates: DataFrame, queries: DataFrame, candidate_block: int, query_block: int, nearest: Callable, kind: str, k: int) -> DataFrame:
    """Each query's ``k`` best candidates among all of its length, by :func:`compare_blocks` over every pair of blocks.

    Both tables hold vec_id and vector; blocks have about the given numbers of rows.
    """
    parts = -(-candidates.count() // candidate_block) or 1
    query_parts = -(-queries.count() // query_block) or 1

    def deal(rows: DataFrame, own: int, other: int, pair: Column) -> DataFrame:
        others = F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))
        dealt = rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(own))).withColumn("other", F.explode(others))
        return dealt.withColumn("key", F.size("vector").cast("long")).withColumn("blocks", pair)

    return compare_blocks(
        deal(candidates, parts, query_parts, F.col("own") * query_parts + F.col("other")),
        deal(queries, query_parts, parts, F.col("other") * query_parts + F.col("own")), nearest, kind, k,
    )

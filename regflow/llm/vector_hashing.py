"""Approximate nearest neighbours by cross-polytope hashing.

A hash table turns each unit vector by a fast pseudo-rotation (three rounds
of random signs and a Hadamard transform) and files it under the signed axis
nearest to it. Near vectors mostly share an axis. A query looks at its
nearest few axes in every table (multiprobe) and ranks what it finds there by
exact cosine. All vectors are filed; crowded axes are split into blocks. A
query that finds too few there is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.tables import stored
from regflow.llm.vectors import best_rows, compare_all, compare_blocks, first_copies, matrix, usable_vectors

TABLES, PROBES = 10, 12
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 2048


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """Turn vectors by the pseudo-rotation of a table, padded with zeros to a power of two."""
    size = 1 << max(1, (rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), size))
    turned[:, :rows.shape[1]] = rows
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned *= flips
        half = 1
        while half < size:  # fast Hadamard transform
            pairs = turned.reshape(len(rows), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
            half *= 2
    return turned


def nearest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each turned vector, nearest first."""
    turned = rotate(rows, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row per vector, table and probed axis: ``key`` names length, table and axis."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                rows = matrix(part.column(1))
                for table in range(tables):
                    axes = nearest_axes(rows, table, probes)
                    keys = (int(length) << 32) + (table << 24) + axes
                    for probe in range(keys.shape[1]):
                        yield pa.RecordBatch.from_arrays([pa.array(keys[:, probe]), *part.columns], ["key", "vec_id", "vector"])

    return vectors.mapInArrow(file, "key long, vec_id long, vector array<double>")


def _nearest(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's k largest cosines. The product of matrices only narrows: its last digits depend on the block."""
    ids, rows = first_copies(ids, rows, k + 1)
    lengths = np.sqrt((rows * rows).sum(1))
    rough = (queries @ rows.T) / lengths
    for query_id, query, near in zip(query_ids, queries, rough):
        own_length = np.sqrt((query * query).sum())
        near[ids == query_id] = -np.inf
        single = near[best_rows(ids, near)]
        least = np.partition(single, len(single) - k)[len(single) - k] if len(single) > k else -np.inf
        kept = np.flatnonzero((near >= least - 1e-9 * own_length) & (near > -np.inf))
        scores = (rows[kept] * query).sum(1) / (lengths[kept] * own_length)
        single = best_rows(ids[kept], scores)
        kept, scores = kept[single], scores[single]
        best = np.lexsort((ids[kept], -scores))[:k]
        yield int(query_id), ids[kept][best], scores[best]


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and score (cosine): the k nearest vectors found for each query.

    ``is_query`` is a condition on vec_id. Vectors that are NULL, empty, zero
    or hold NULL or non-finite components take no part; vectors of different
    lengths are not compared. More tables or probes find more and cost more.
    A query has fewer than k rows only if there are fewer candidates.
    """
    usable = usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0))
    candidates, queries = _filed(usable, tables, 1), _filed(usable.where(is_query), tables, probes)
    sizes = candidates.groupBy("key").agg(F.ceil(F.count("*") / CANDIDATE_BLOCK).alias("parts"))
    asked = queries.groupBy("key").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("query_parts"))
    parts = sizes.join(asked, "key")  # axes that no query looks at drop out

    def deal(rows: DataFrame, own: str, other: str, first: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own))
        dealt = rows.join(parts, "key").withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        a, b = ("mine", "theirs") if first else ("theirs", "mine")
        return dealt.withColumn("blocks", F.col(a) * (1 << 31) + F.col(b))

    def nearest(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray) -> Iterator[tuple]:
        return _nearest(ids, rows, query_ids, wanted, k)

    found = stored(compare_blocks(
        deal(candidates, "parts", "query_parts", True), deal(queries, "query_parts", "parts", False), nearest, "double", k), "near_vectors")
    full = found.where(F.col("rank") == k).select("query_id")
    short = usable.where(is_query).join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(
        compare_all(usable, short, CANDIDATE_BLOCK, QUERY_BLOCK, nearest, "double", k))

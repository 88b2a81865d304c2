"""Exact search for the largest inner products by the threshold algorithm.

Each block of candidates keeps one sorted list per dimension. A query reads
all lists in step, from the end that suits its sign, and scores every
candidate it meets. What it has not met cannot score above the sum of the
values where it stands in the lists; once that bound cannot beat the k-th
result, the search stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.vectors import best_rows, compare_all, first_copies, usable_vectors

CANDIDATE_BLOCK, QUERY_BLOCK = 16384, 2048


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of different ids, ties to smaller ids; ``ids`` ascend."""
    single = best_rows(ids, scores)
    ids, scores = ids[single], scores[single]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        kept = np.concatenate([above, equal[:k - len(above)]])
    else:
        kept = np.arange(len(scores))
    return single[kept[np.lexsort((ids[kept], -scores[kept]))]]


def threshold_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's k best rows by inner product, its own id left out. Whole numbers are summed exactly."""
    ids, rows = first_copies(ids, rows, k + 1)
    order = np.argsort(rows, axis=0, kind="stable")
    lists = np.take_along_axis(rows, order, axis=0)
    size = len(ids)
    for query_id, query in zip(query_ids, queries):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = np.zeros(size, bool)
        depth, step, results = 0, max(4 * k, size // 32), None
        seen, scores = np.empty(0, "i8"), np.empty(0)
        while depth < size:
            further = min(size, depth + step)
            before = met.copy()
            met[order[size - further:size - depth, up]] = True
            met[order[depth:further, down]] = True
            if not len(up) and not len(down):
                met[:] = True  # a zero query scores 0 with every row
                further = size
            new = np.flatnonzero(met & ~before)
            new = new[ids[new] != query_id]
            seen, scores = np.concatenate([seen, new]), np.concatenate([scores, rows[new] @ query])
            depth = further
            in_order = np.argsort(seen, kind="stable")
            seen, scores = seen[in_order], scores[in_order]
            kept = _best(ids[seen], scores, k)
            seen, scores = seen[kept], scores[kept]
            bound = lists[size - depth, up] @ query[up] + lists[depth - 1, down] @ query[down]
            if len(kept) == k and bound < scores[-1]:
                break
        yield int(query_id), ids[seen], scores.astype("i8")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k largest inner products of floor(``scale`` * component).

    ``is_query`` is a condition on vec_id. Vectors that are NULL, empty or
    hold NULL or non-finite components take no part; vectors of different
    lengths are not compared. Scores are exact up to 2^53.
    """
    whole = usable_vectors(vectors).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    return compare_all(
        whole, whole.where(is_query), CANDIDATE_BLOCK, QUERY_BLOCK,
        lambda ids, rows, query_ids, asked: threshold_search(ids, rows, query_ids, asked, k), "long", k,
    )

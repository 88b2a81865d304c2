"""Group near-duplicate vectors by product quantisation.

1. Equal vectors go on as one, with their number. A bounded sample of them
   gives the centres of coarse lists and, for what is left of a vector after
   its centre is taken off, a small codebook for each group of dimensions.
2. Every vector is filed in the list of its nearest centre, with its codes and
   its coding error.
3. A vector looks at every list that can hold one close enough: those whose
   border with its own list lies within reach. So the number of probes follows
   from the threshold and the data.
4. There its distance to each member is added up from a table of distances to
   the codewords. Members that the coding error cannot rule out are compared by
   exact cosine.

Members within half of the allowed distance from their centre are all linked
with each other, so they are counted and not compared. Neighbouring lists
travel together in blocks, and a vector goes only to blocks with a list that it
looks at. Long lists take several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.components import connected_components
from regflow.llm.grouping import group_bounds, small_batches, whole_groups
from regflow.llm.tables import stored
from regflow.llm.vectors import matrix

#: The most coarse lists, sampled vectors for each of them, dimensions that share a codebook, and its codewords.
LISTS, SAMPLE_A_LIST, SUBSPACE, CODEWORDS = 4096, 16, 8, 256
BLOCK = 16384
#: How far a border may lie, in standard deviations of a step of the allowed length in a random direction.
SPREAD = 4.0
_SLACK = 1e-6  # far above rounding errors of distances between unit vectors


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all rows and centres."""
    return np.maximum((rows * rows).sum(1)[:, None] - 2 * (rows @ centres.T) + (centres * centres).sum(1), 0)


def cluster_centres(rows: np.ndarray, count: int, sweeps: int = 10) -> np.ndarray:
    """k-means centres, starting from rows spread over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(sweeps):
        nearest = _distances(rows, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[used] = np.add.reduceat(rows[order], first) / np.diff(first, append=len(rows))[:, None]
    return centres


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows as doubles times powers of two, so that squares neither overflow nor vanish."""
    rows = rows.astype("f8")
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1))[1][:, None])


def unit(rows: np.ndarray) -> np.ndarray:
    rows = scaled(rows)
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres and one codebook for each group of dimensions, for vectors of one length."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        centres = cluster_centres(rows, lists)
        # Neighbouring lists get neighbouring numbers, along the direction in which the centres differ most.
        middle = centres - centres.mean(0)
        centres = centres[np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0], kind="stable")]
        left = rows - centres[_distances(rows, centres).argmin(1)]
        return cls(centres, [cluster_centres(part, CODEWORDS) for part in cls.parts(left)])

    @classmethod
    def plain(cls, length: int) -> Quantiser:
        """A single list without codes, for lengths that the sample lacks: all its members are compared exactly."""
        return cls(np.zeros((1, length)), [np.zeros((1, p.shape[1])) for p in cls.parts(np.zeros((1, length)))])

    @staticmethod
    def parts(rows: np.ndarray) -> list[np.ndarray]:
        return np.split(rows, range(SUBSPACE, rows.shape[1], SUBSPACE), axis=1)

    def encode(self, rows: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of unit vectors in their lists, and the distances between vectors and codes."""
        left = rows - self.centres[lists]
        codes = [_distances(part, book).argmin(1) for part, book in zip(self.parts(left), self.codebooks)]
        coded = np.concatenate([book[c] for c, book in zip(codes, self.codebooks)], axis=1)
        return np.stack(codes, 1).astype("u1"), np.sqrt(((left - coded) ** 2).sum(1))

    def place(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each unit vector's list, whether it is in the list's inner part, and which lists it looks at."""
        apart = _distances(rows, self.centres)
        own = apart.argmin(1)
        nearest = apart[np.arange(len(rows)), own]
        border = 2 * np.sqrt(_distances(self.centres, self.centres))[own] * min(1, SPREAD / rows.shape[1] ** 0.5)
        return own, np.sqrt(nearest) <= reach / 2 - _SLACK, apart - nearest[:, None] <= reach * border + _SLACK

    def code_distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances between the codes of one list (rows) and unit vectors (columns), added up from tables."""
        total = np.zeros((len(codes), len(queries)), "f4")
        for part, book, own in zip(self.parts(queries - self.centres[centre]), self.codebooks, codes.T):
            total += _distances(book, part).astype("f4")[own]
        return np.sqrt(total)


_FILED = ["key", "query", "node", "weight", "vector", "list", "codes", "error"]


def _filed(nodes: DataFrame, quantisers: dict[int, Quantiser], groups: int, reach: float) -> DataFrame:
    """Each node once as a member of its list (``query`` is 0) and once for every group of lists it looks at (1)."""
    kind = nodes.schema["vector"].dataType.simpleString()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                quantiser = quantisers.get(length) or Quantiser.plain(length)
                rows, lists = unit(matrix(part.column(2))), len(quantiser.centres)
                own, inner, seen = quantiser.place(rows, reach)
                codes, error = quantiser.encode(rows, own)
                group = np.arange(lists) * groups // lists
                yield pa.RecordBatch.from_arrays([
                    pa.array((length << 32) + group[own]), pa.array(np.zeros(len(rows), "i4")), *part.columns, pa.array(2 * own + inner),
                    pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], _FILED)
                first = np.flatnonzero(np.diff(group, prepend=-1))
                who, where = np.nonzero(np.logical_or.reduceat(seen, first, axis=1))
                asks = part.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([
                    pa.array((length << 32) + group[first][where]), pa.array(np.ones(len(who), "i4")), *asks.columns,
                    *(pa.nulls(len(who), t) for t in (pa.int64(), pa.binary(), pa.float64()))], _FILED)

    return nodes.select("node", "weight", "vector").mapInArrow(
        file, f"key long, query int, node long, weight long, vector {kind}, list long, codes binary, error double")


def _deal(filed: DataFrame) -> DataFrame:
    """Name for each row the pairs of blocks of its group of lists in which it takes part."""
    member = F.col("query") == 0
    sizes = filed.groupBy("key").agg(
        F.ceil(F.count_if(member) / BLOCK).alias("parts"), F.ceil(F.count_if(~member) / BLOCK).alias("query_parts")
    ).where("parts > 0 AND query_parts > 0")
    own = F.pmod(F.xxhash64("node"), F.when(member, F.col("parts")).otherwise(F.col("query_parts")))
    others = F.sequence(F.lit(0).cast("long"), F.when(member, F.col("query_parts")).otherwise(F.col("parts")) - 1)
    met = filed.join(sizes, "key").withColumn("own", own).withColumn("other", F.explode(others))
    pair = F.when(member, F.col("own") * (1 << 31) + F.col("other")).otherwise(F.col("other") * (1 << 31) + F.col("own"))
    return met.select("key", pair.alias("blocks"), *_FILED[1:])


def _linked(queries: np.ndarray, members: np.ndarray, lists: np.ndarray, codes: np.ndarray, error: np.ndarray, quantiser: Quantiser,
            cosine: float, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked queries and members. ``lists`` ascend and hold twice each member's list, plus 1 in its inner part."""
    queries, members = scaled(queries), scaled(members)
    sizes, own_sizes = (np.sqrt((rows * rows).sum(1)) for rows in (members, queries))
    units = queries / own_sizes[:, None]
    own, inner, seen = quantiser.place(units, reach)
    first = np.flatnonzero(np.diff(lists, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(lists))):
        centre = int(lists[a]) >> 1
        # Inner members of one list are linked with each other anyway.
        asks = np.flatnonzero(seen[:, centre] & ~((own == centre) & inner & bool(lists[a] & 1)))
        for at in range(0, len(asks), 512):
            some = asks[at:at + 512]
            near = quantiser.code_distances(units[some], centre, codes[a:b]) <= (reach + error[a:b] + 1e-3)[:, None]
            j, i = np.nonzero(near)
            for k in range(0, len(i), 1 << 16):
                q, m = some[i[k:k + (1 << 16)]], a + j[k:k + (1 << 16)]
                linked = (queries[q] * members[m]).sum(1) / (own_sizes[q] * sizes[m]) >= cosine
                yield q[linked], m[linked]


def _compare(dealt: DataFrame, quantisers: dict[int, Quantiser], cosine: float, reach: float) -> DataFrame:
    """``a``, ``b`` and ``links``: a node's number of links in one block (with itself as ``b``), and ties that connect all linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            asks, nodes, weights = (table.column(c).to_numpy() for c in ("query", "node", "weight"))
            for a, b in group_bounds(table, 2):
                split = a + int(np.searchsorted(asks[a:b], 1))
                if split in (a, b):
                    continue
                length = table.column("key")[a].as_py() >> 32
                rows = matrix(table.column("vector").slice(a, b - a))
                codes = np.frombuffer(b"".join(table.column("codes").slice(a, split - a).to_pylist()), "u1").reshape(split - a, -1)
                lists, error = (table.column(c).slice(a, split - a).to_numpy() for c in ("list", "error"))
                pairs = list(_linked(rows[split - a:], rows[:split - a], lists, codes, error,
                                     quantisers.get(length) or Quantiser.plain(length), cosine, reach))
                query, member = (np.concatenate([p[k] for p in pairs]) if pairs else np.empty(0, int) for k in (0, 1))
                other = nodes[split + query] != nodes[a + member]
                query, member = query[other], member[other]
                order = np.argsort(query, kind="stable")
                query, member = query[order], member[order]
                first = np.flatnonzero(np.diff(query, prepend=-1))
                node = nodes[split + query[first]]
                links = np.add.reduceat(weights[a + member], first) if len(first) else node
                left, right, group = [], [], np.arange(split - a)
                for i, own in enumerate(np.split(member, first[1:]) if len(first) else []):
                    groups, one = np.unique(group[own], return_index=True)
                    left += [node[i]] * len(one)  # one tie to each group of members not yet connected
                    right += nodes[a + own[one]].tolist()
                    if len(groups) > 1:
                        group[np.isin(group, groups)] = groups[0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(node, np.array(left, "i8"))), pa.array(np.append(node, np.array(right, "i8"))),
                    pa.array(np.append(links, np.zeros(len(left), "i8")))], ["a", "b", "links"])

    return dealt.repartition("key", "blocks").sortWithinPartitions("key", "blocks", "query", "list").mapInArrow(
        compare, "a long, b long, links long")


def _fit(nodes: DataFrame, lists: int) -> dict[int, Quantiser]:
    """A quantiser for each length in a sample of ``SAMPLE_A_LIST`` vectors a list, but at least 4,096 in all."""
    drawn = nodes.orderBy(F.xxhash64("node")).limit(max(4096, SAMPLE_A_LIST * lists)).select("vector").toArrow().column(0).combine_chunks()
    lengths = drawn.value_lengths().to_numpy()
    return {int(n): Quantiser.fit(unit(matrix(drawn.take(pa.array(np.flatnonzero(lengths == n))))), lists) for n in np.unique(lengths)}


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, ``n_links`` and ``component_id``, the smallest vec_id it reaches by links.

    Two vectors of one length are linked if their cosine is at least
    ``cosine`` (above 0). With more than 16 dimensions a link between two
    lists is missed with a chance below one in 10,000. Vectors that are NULL, empty, zero or hold NULL or
    non-finite components have no links. Rows that repeat vec_id and vector count
    once. Vectors without a vec_id are linked like others but cannot name a
    component. Other columns are not read.
    """
    given = vectors.schema[column].dataType.simpleString()
    numbers = F.col(column).cast(given if given == "array<float>" else "array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = (F.size(column) > 0) & finite & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, numbers).alias("vector")).distinct()
    # Equal vectors meet by a 128-bit digest.
    digest = {"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), F.reverse("vector"))}
    rows = stored(rows.withColumns(digest), "vectors")
    nodes = rows.where("vector IS NOT NULL").groupBy("h1", "h2").agg(
        F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("vec_id").alias("least_id"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")

    reach = float(np.sqrt(2 - 2 * cosine))
    count = nodes.count()
    quantisers = _fit(nodes, min(LISTS, int(count ** 0.5) + 1))
    filed = stored(_filed(nodes, quantisers, -(-count // BLOCK) or 1, reach), "vector_lists")
    compared = _compare(_deal(filed), quantisers, cosine, reach)
    inner = filed.where("query = 0 AND list % 2 = 1").select("key", "list", "node", "weight")
    whole = inner.groupBy("key", "list").agg(F.sum("weight").alias("all"), F.min("node").alias("b"))
    among_inner = inner.join(whole, ["key", "list"]).select(F.col("node").alias("a"), "b", (F.col("all") - F.col("weight")).alias("links"))
    ties = stored(compared.unionByName(among_inner), "vector_links")

    links = ties.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    members = connected_components(ties.select("a", "b"))
    known = nodes.select("h1", "h2", "node", "weight", "least_id").join(links, "node", "left").join(members, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = known.join(least, "component").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    alone = F.col("vector").isNull()
    return rows.join(found, ["h1", "h2"], "left").select(
        "vec_id", F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))

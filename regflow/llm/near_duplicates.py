"""Group near-duplicate documents by an inverted join on signature coordinates.

1. Every text becomes its set of word shingles, and the set a MinHash
   signature: the smallest value under each of 32 hash functions. Two sets
   agree in a coordinate with the probability of their similarity. Texts with
   equal sets go on as one.
2. Sets are posted under their coordinate values. Sets that are similar
   enough agree in at least ``matches_needed`` coordinates, so they meet
   even if each is posted only under its rarest values (its prefix) and the
   values of common passages are skipped.
3. Within a posting list the agreeing coordinates are counted, and sets that
   reach the threshold are tied together. Only the ties that connect them are
   kept, not all pairs, so a list of n copies gives n - 1 ties.
4. Tied sets form clusters. Inside each the links are confirmed on the full
   shingle sets, again keeping what connects.

Long lists and large clusters are split into blocks, and each pair of blocks
is handled by itself, so no group has to fit one task and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.components import connected_components
from regflow.llm.grouping import block_pairs, group_bounds, small_batches, whole_groups
from regflow.llm.shingles import mix, shingle_set, text_bytes
from regflow.llm.tables import stored

COORDINATES = 32
_FACTORS = np.random.default_rng(5).integers(0, 2**64, COORDINATES, "u8") | np.uint64(1)
#: Members of a posting list, and shingles of a cluster, that one block holds.
LIST_BLOCK = 2048
CLUSTER_BLOCK = 4_000_000


def matches_needed(similarity: float, missed: float = 1e-7) -> int:
    """Coordinates in which sets of this similarity agree, but for a share of ``missed``."""
    below, matches = 0.0, 0
    while True:
        below += comb(COORDINATES, matches) * similarity**matches * (1 - similarity) ** (COORDINATES - matches)
        if below > missed:
            return max(1, matches)
        matches += 1


def signatures(documents: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, text_key, n_shingles, the set's 128-bit digest ``h1``, ``h2``, and its signature as ``coordinates``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, digests, rows = [], [], []
            for data in text_bytes(batch.column(2)):
                shingles = shingle_set(data, words)
                sizes.append(len(shingles))
                digests.append((int(shingles.sum(dtype="u8")), int(mix(shingles ^ np.uint64(77)).sum(dtype="u8"))))
                # The minimum of many values is small, so it is mixed before it is cut to 31 bits.
                rows.append((mix(np.array([(shingles * f).min() for f in _FACTORS])) >> np.uint64(33)).tolist() if len(shingles) else None)
            halves = np.array(digests, "u8").reshape(-1, 2).view("i8")
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                pa.array(rows, pa.list_(pa.int32())),
            ], ["doc_id", "text_key", "n_shingles", "h1", "h2", "coordinates"])

    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, h1 long, h2 long, coordinates array<int>")


def spanning_ties(count: int, agree: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect what ``agree`` links, without a pair more; ``agree(i, others)`` tells which others link to i."""
    ties, left = [], np.arange(count)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            here = reached.pop()
            linked = agree(here, left)
            new = left[linked]
            ties += [(here, int(n)) for n in new]
            reached += new.tolist()
            left = left[~linked]
    return ties


def _ties_batch(left: list, right: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def candidate_ties(nodes: DataFrame, needed: int) -> DataFrame:
    """Ties ``a``-``b`` that connect all nodes agreeing in ``needed`` coordinates. ``nodes``: node, coordinates."""
    prefix = COORDINATES - needed + 1
    postings = nodes.select("node", F.posexplode("coordinates").alias("place", "value")).select(
        "node", (F.col("place") * (1 << 31) + F.col("value")).alias("posting")
    )
    shared = postings.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    met = postings.join(shared, "posting")
    # A node's values that nobody shares come first in its prefix and need no posting.
    met = met.select("*", F.expr("row_number() OVER (PARTITION BY node ORDER BY members, posting)").alias("place"),
                     F.expr("count(*) OVER (PARTITION BY node)").alias("shared"))
    posted = met.where(F.col("place") <= prefix - (COORDINATES - F.col("shared")))
    blocks = F.ceil(F.col("members") / LIST_BLOCK)
    sketch = nodes.select("node", "coordinates")
    rows = posted.select("node", "posting", F.explode(block_pairs(blocks, F.xxhash64("node"))).alias("blocks")).join(
        sketch, "node").select("posting", "blocks", "node", F.transform("coordinates", lambda c: (c % 251 - 125).cast("byte")).alias("sketch"))

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            ids = table.column("node").to_numpy()
            sketches = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            left, right = [], []
            spans = np.array(list(group_bounds(table, 2)))
            sizes = spans[:, 1] - spans[:, 0]
            pairs = spans[sizes == 2, 0]  # most lists have two members
            pairs = pairs[(sketches[pairs] == sketches[pairs + 1]).sum(1) >= needed]
            left += ids[pairs].tolist()
            right += ids[pairs + 1].tolist()
            for a, b in spans[sizes > 2].tolist():
                own = sketches[a:b]
                for i, j in spanning_ties(b - a, lambda i, others, own=own: (own[others] == own[i]).sum(1) >= needed):
                    left.append(ids[a + i])
                    right.append(ids[a + j])
            yield _ties_batch(left, right)

    dealt = rows.repartition("posting", "blocks").sortWithinPartitions("posting", "blocks")
    return dealt.mapInArrow(tie, "a long, b long").distinct()


def _confirmed(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Ties that connect all sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(columns.max()) + 1, bool)

    def agree(i: int, others: np.ndarray) -> np.ndarray:
        # Sizes this far apart cannot reach the similarity.
        near = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        linked = np.zeros(len(others), bool)
        close = others[near]
        if len(close):
            own = columns[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            ends = np.cumsum(sizes[close])
            at = np.arange(ends[-1]) + np.repeat(starts[close] - ends + sizes[close], sizes[close])
            common = np.add.reduceat(marked[columns[at]].astype("i8"), ends - sizes[close])
            marked[own] = False
            linked[near] = 100 * common >= percent * (sizes[close] + sizes[i] - common)
        return linked

    return spanning_ties(len(sets), agree)


def near_duplicate_groups(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, and component_id, the smallest doc_id it reaches by links.

    Two documents are linked if their shingle sets have 100 * intersection
    >= ``percent`` * union. Texts of fewer words are one shingle; texts
    without words are linked with nothing. Documents without a doc_id take
    part, and form components without an id if they are alone.
    """
    signed = stored(signatures(documents, words), "signatures")
    unlike = signed.where("n_shingles > 0")
    nodes = stored(
        unlike.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.max("n_shingles").alias("n_shingles"),
                                       F.min("doc_id").alias("smallest"), F.first("coordinates").alias("coordinates"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_sets")
    clusters = connected_components(candidate_ties(nodes, matches_needed(percent / 100)))

    weights = clusters.join(nodes.select("node", "n_shingles", "one", "h1"), "node")
    blocks = weights.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("parts"))
    wanted = weights.join(blocks, "component").select(
        "component", "node", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key"),
        block_pairs(F.col("parts"), F.xxhash64("node")).alias("pairs"),
    )
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.join(wanted, keyed["doc_id"].eqNullSafe(wanted["_id"]) & (keyed["text_key"] == wanted["_key"])).select(
        "component", F.explode("pairs").alias("blocks"), "node", "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            ids = table.column("node").to_numpy()
            left, right = [], []
            for a, b in group_bounds(table, 2):
                sets = [shingle_set(t, words) for t in text_bytes(table.column("text").slice(a, b - a).combine_chunks())]
                for i, j in _confirmed(sets, percent):
                    left.append(ids[a + i])
                    right.append(ids[a + j])
            yield _ties_batch(left, right)

    links = texts.repartition("component", "blocks").sortWithinPartitions("component", "blocks").mapInArrow(confirm, "a long, b long")
    members = connected_components(links).withColumnRenamed("component", "class")
    classes = nodes.select("h1", "h2", "node", F.col("smallest").alias("doc_id")).join(members, "node", "left").withColumn("class", F.coalesce("class", "node"))
    smallest = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(smallest, "class").select("h1", "h2", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(found, ["h1", "h2"], "left").select("doc_id", "text_key", "n_shingles", alone.alias("component_id"))


def _free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def drop_near_duplicates(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id; rows that repeat doc_id and text count as one.

    Documents without words have no duplicates, except rows that repeat them.
    A document without a doc_id is kept only if no other of its group has one.
    """
    groups = near_duplicate_groups(documents, percent, words)
    # Documents without a component are alone under their own key.
    group = F.struct(F.coalesce("component_id", F.lit(-1)), F.when(F.col("component_id").isNull(), F.col("text_key")))
    doc_id, text = _free_name("id_key", documents.columns), _free_name("text_key", documents.columns)
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(-1)).alias(doc_id), F.col("text_key").alias(text))
    kept = groups.groupBy(group.alias("group"), (F.col("n_shingles") == 0).alias("wordless")).agg(F.min(key).alias("one"))
    keyed = documents.withColumns({doc_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), text: F.xxhash64("text")})
    return keyed.join(kept.select(f"one.{doc_id}", f"one.{text}"), [doc_id, text]).dropDuplicates([doc_id, text]).select(*documents.columns)

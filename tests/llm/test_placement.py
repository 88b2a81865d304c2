"""Sharding, mixing and vector search against plain Python, and the pipeline end to end, on tables made up for these tests."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from regflow.llm import mixing, sharding, threshold_search, vector_hashing
from tests.conftest import frame


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).select(F.when(F.col("id") > 2, F.col("id")).alias("key"))
    for shards in (1, 8, 64, 300):
        moved = keys.select(sharding.shard_of(F.col("key"), shards).alias("a"), sharding.shard_of(F.col("key"), shards + 1).alias("b"))
        assert moved.where(f"a <> b AND b <> {shards} OR a < 0 OR a >= {shards}").count() == 0
    placed = sharding.assign_shards(keys.withColumn("slot", F.lit("old")), "key", 8).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) and 350 < len(s) < 650 for s in slots.values())


def test_shares_stop_at_their_caps(spark):
    rows = frame(spark, [("a", 5.0, 10.0), ("b", 2.0, 100.0), ("c", 1.0, 100.0), (None, 1.0, 0.0)], "name string, weight double, cap double")
    shared = {r["name"]: r["share"] for r in mixing.share_out(rows, F.lit(70), F.col("weight"), F.col("cap"), "share").collect()}
    assert shared == {"a": 10.0, "b": 40.0, "c": 20.0, None: 0.0}
    everything = mixing.share_out(rows, F.lit(1e6), F.col("weight"), F.col("cap"), "share")
    assert everything.where("share <> cap").count() == 0


def test_sources_come_near_their_targets(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["hot"] * 5 + ["b", "c", None]), rng.choice([0, 1, 30, 200, 900])) for i in range(3000)] + [(None, "b", 5)] * 3
    docs = frame(spark, rows, "doc_id long, source string, size long").withColumn("preference", mixing.length_preference(F.col("size")))
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    for rate in (0.3, 1.0, 1.4, 2.0):
        targets = frame(spark, [(s, n * rate) for s, n in sizes.items()], "source string, target double")
        plan = mixing.plan_mix(docs, targets)
        taken = mixing.with_copies(docs, plan)
        sums = {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
        assert all(abs(sums[s] - n * rate) <= 450 for s, n in sizes.items())  # half the longest document
        assert taken.where("copies > 2 OR copies < 0").count() == 0
        assert taken.exceptAll(mixing.with_copies(docs.repartition(5), mixing.plan_mix(docs.repartition(5), targets))).count() == 0


def vectors(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(700, 12)).astype("f4")
    rows[200:500] = rows[200]  # one very common vector
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(900, None), (800, [1.0, None]), (950, [float("nan")] * 12), (850, [0.0] * 12), (None, rows[0].tolist()), (750, [])]
    return rows.astype("f8"), frame(spark, table + odd, "vec_id long, embedding array<float>")


def test_threshold_search_equals_all_products(spark):
    rows, table = vectors(spark)
    whole = np.vstack([np.floor(rows * 1024), np.zeros((1, 12))])
    ids = np.append(np.arange(700), 850)
    want = []
    for q in [i for i in ids if i % 50 == 0]:
        scores = whole @ whole[list(ids).index(q)]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        want += [(int(q), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)]
    got = threshold_search.top_inner_products(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_rows_hide_no_neighbour(spark):
    rng = np.random.default_rng(10)
    rows = rng.normal(size=(40, 4)).astype("f4")
    rows[20:32] = rows[20]
    once = [(i, v.tolist()) for i, v in enumerate(rows)]
    # Every row twice, one of them often, and ids that also have a second, worse vector.
    often = once * 2 + once[20:21] * 15 + [(i, (rows[i] * 0.99 + 0.001).tolist()) for i in range(0, 40, 3)]
    table = frame(spark, often, "vec_id long, embedding array<float>")
    for search, turn, k in ((threshold_search.top_inner_products, lambda v: np.floor(v * 1024), 10),
                            (vector_hashing.nearest_by_cosine, lambda v: v / np.linalg.norm(v), 5)):
        want, scores = {}, collections.defaultdict(lambda: -np.inf)
        for (a, u), (b, v) in ((x, y) for x in often for y in often if x[0] % 10 == 0 and x[0] != y[0]):
            scores[a, b] = max(scores[a, b], round(float(turn(np.array(u)) @ turn(np.array(v))), 9))
        for q in range(0, 40, 10):
            want[q] = sorted((-s, b) for (a, b), s in scores.items() if a == q)[:k]
        # With 4 dimensions, 8 probes look at every axis.
        got = collections.defaultdict(list)
        for r in search(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
            got[r["query_id"]].append((-round(r["score"], 9), r["vec_id"]))
        assert {q: [s for s, _ in v] for q, v in got.items()} == {q: [s for s, _ in v] for q, v in want.items()}
        assert all(len({i for _, i in v}) == k for v in got.values())


def test_hashing_finds_nearly_all_neighbours(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    got = collections.defaultdict(list)
    for r in vector_hashing.nearest_by_cosine(table, F.col("vec_id") % 20 == 0).collect():
        got[r["query_id"]].append(r["vec_id"])
        assert abs(r["score"] - unit[r["query_id"]] @ unit[r["vec_id"]]) < 1e-12
    hits = 0
    for q in range(0, 700, 20):
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 700, 20)) and hits >= 0.9 * 5 * 35


def test_hashing_finds_all_of_a_few_vectors(spark):
    rows = np.random.default_rng(11).normal(size=(9, 64))
    # Six vectors of one length and three of another, which are not compared with them.
    table = frame(spark, [(i, v[:64 if i < 6 else 40].tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = collections.defaultdict(set)
    for r in vector_hashing.nearest_by_cosine(table, F.lit(True)).collect():
        got[r["query_id"]].add(r["vec_id"])
    assert got == {i: set(range(6) if i < 6 else range(6, 9)) - {i} for i in range(9)}

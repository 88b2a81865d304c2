"""Exact row numbering: equal to a window row_number, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from regflow.operators.ranking import number_rows
from tests.conftest import frame


def _data(spark):
    rng = random.Random(3)
    # One hot group holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"g{rng.randint(0, 20)}", rng.randint(0, 50), i) for i in range(3000)]
    return frame(spark, rows, "g string, v int, id int")


def test_numbering_equals_window_row_number(spark):
    df = _data(spark)
    for parts in (1, 3, 8, 29):
        got = number_rows(df, ["v", "id"], partition_by=["g"], name="n", total_name="t", num_partitions=parts)
        want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))).withColumn(
            "t", F.count("*").over(Window.partitionBy("g")))
        assert sorted(map(tuple, got.select("g", "v", "id", "n", "t").collect())) == sorted(
            map(tuple, want.select("g", "v", "id", "n", "t").collect()))


def test_numbering_without_groups_covers_one_to_n(spark):
    df = _data(spark).repartition(7)
    got = number_rows(df, ["id"], name="n", num_partitions=5).select("id", "n").collect()
    assert sorted(r["n"] for r in got) == list(range(1, 3001))
    assert all(r["n"] == r["id"] + 1 for r in got)


def test_numbers_are_exact_on_a_large_table_with_a_payload(spark, scratch_dir):
    # Far more rows than a range exchange samples; the payload is no sort key.
    df = spark.range(400_000).select((F.xxhash64("id") % 1000).alias("v"), F.repeat(F.lit("x"), 20).alias("payload"), "id")
    number_rows(df, ["v"], name="n", num_partitions=16).write.parquet(f"{scratch_dir}/numbered")
    rows = spark.read.parquet(f"{scratch_dir}/numbered")
    assert rows.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (400_000, 400_000, 1, 400_000)
    places = rows.groupBy("v").agg((F.max("n") - F.min("n") + 1 - F.count("*")).alias("gap"))
    assert places.where("gap <> 0").count() == 0


def test_null_groups_and_equal_keys_are_numbered(spark):
    df = frame(spark, [(None, 1)] * 50 + [("a", 1)] * 3 + [("b", None)], "g string, v int")
    got = number_rows(df, ["v"], partition_by=["g"], name="n", num_partitions=7).collect()
    assert sorted(r["n"] for r in got if r["g"] is None) == list(range(1, 51))
    assert sorted(r["n"] for r in got if r["g"] == "a") == [1, 2, 3]


def test_numbers_are_right_when_files_hold_few_rows(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        test_numbering_equals_window_row_number(spark)
        test_numbering_without_groups_covers_one_to_n(spark)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")

"""Stored edge tables in buckets: rows of one (regulon, regulator) lie in the same bucket of both tables.

Spark then joins the two bucket by bucket, without a shuffle. It knows of
buckets through its catalog only, so each session registers the folders as
external tables. The store itself remembers how many buckets it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.session import input_key
from regflow.sources.sinks import store_if_empty, table_exists_with_rows

#: The tables and their columns.
BUCKETED_TABLES = {
    "mutation_edges": "row_ord bigint, regulon string, mutation string, regulator string, mutation_role string",
    "regulator_edges": "regulon string, regulator string, regulator_role string",
}
BUCKET_KEYS = ("regulon", "regulator")


def plan_buckets(spark: SparkSession, location: str) -> None:
    """Fix a new store's number of buckets: as many as the session has shuffle partitions."""
    if any(table_exists_with_rows(spark, f"{location}/{name}") for name in BUCKETED_TABLES):
        return  # tables stored without buckets stay as they are
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_if_empty(spark.createDataFrame([(count,)], "buckets int"), f"{location}/edge_buckets")


def _bucket_count(spark: SparkSession, location: str) -> int | None:
    path = f"{location}/edge_buckets"
    return spark.read.parquet(path).first()["buckets"] if table_exists_with_rows(spark, path) else None


def _register(spark: SparkSession, location: str, name: str, buckets: int) -> str:
    """Make the folder known to this session's catalog; its files stay as they are."""
    table = f"regflow_{name}_{input_key(location, str(buckets))}"
    keys = ", ".join(BUCKET_KEYS)
    path = f"{location}/{name}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({BUCKETED_TABLES[name]}) USING parquet "
              f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return table


def store_buckets(df: DataFrame, location: str, name: str) -> None:
    """Store ``df`` at ``location/name`` unless rows are there, with one file a bucket."""
    spark = df.sparkSession
    path, buckets = f"{location}/{name}", _bucket_count(spark, location)
    if buckets is None:
        store_if_empty(df.sortWithinPartitions(*BUCKET_KEYS), path)
    elif not table_exists_with_rows(spark, path):
        df.repartition(buckets, *BUCKET_KEYS).write.insertInto(_register(spark, location, name, buckets))


def read_buckets(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The stored table, with its buckets if it was stored in any."""
    files = spark.read.schema(BUCKETED_TABLES[name]).parquet(f"{location}/{name}")  # fails if there is no such folder
    buckets = _bucket_count(spark, location)
    return spark.table(_register(spark, location, name, buckets)) if buckets else files

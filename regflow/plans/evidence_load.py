"""The evidence load: parse evidence lines, store new facts, quarantine rejects, refresh entity ids.

The store holds four tables under one location:

* ``evidence``       facts, partitioned by relation and tier, append-only
* ``term_words``     bitmaps of the articles that name each term, append-only
* ``entities``       (kind, name, id), append-only, so ids never change
* ``rejected_lines`` lines that gave no fact, with the reason

Every step appends only rows not yet stored (anti-joins on the full key),
so a rerun over the same lines adds nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow import schemas
from regflow.operators import evidence as e
from regflow.operators import literature as lit
from regflow.sources.sinks import append_table, table_exists_with_rows

EVIDENCE_PARTITIONS = ("relation", "hr")
# A relation and tier with more facts in one batch gets several files.
FACTS_PER_FILE = 5_000_000


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists_with_rows(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


REJECTS_SCHEMA = "file_name string, line_no bigint, reason string"


def read_facts(spark: SparkSession, location: str) -> DataFrame:
    """The stored facts in fact-column order (partition columns come last in the files' layout)."""
    return read_or_empty(spark, f"{location}/evidence", schemas.EVIDENCE).select(*e.FACT_COLUMNS)


def store_term_words(spark: SparkSession, location: str, new: DataFrame) -> None:
    """Append the bitmap words of new facts, so that term counts need no stored fact again.

    A store that was filled without them first gets the words of all its facts.
    """
    path = f"{location}/term_words"
    if not table_exists_with_rows(spark, path):
        new = read_facts(spark, location).unionByName(new.select(*e.FACT_COLUMNS))
    append_table(lit.term_words(new).sortWithinPartitions("term"), path)


def term_counts(spark: SparkSession, location: str) -> DataFrame:
    """The five article counts of every tier and term, from the stored words of all loads."""
    path = f"{location}/term_words"
    if not table_exists_with_rows(spark, path):
        return lit.all_term_counts(read_facts(spark, location))
    return lit.count_words(lit.merge_words(spark.read.parquet(path)))


def store_new_facts(spark: SparkSession, location: str, facts: DataFrame) -> None:
    """Append the facts not yet stored to ``location/evidence``, in few files per relation and tier.

    Their bitmap words are stored first. If the load stops in between, the
    next one stores the same words again, which changes no count.
    """
    stored = read_or_empty(spark, f"{location}/evidence", schemas.EVIDENCE)
    # One row per relation and tier.
    files = F.broadcast(facts.groupBy(*EVIDENCE_PARTITIONS).agg(F.ceil(F.count(F.lit(1)) / FACTS_PER_FILE).alias("_files")))
    new = e.new_evidence(stored, facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_term_words(spark, location, new)
        dealt = new.join(files, list(EVIDENCE_PARTITIONS), "left").repartition(
            *EVIDENCE_PARTITIONS, F.pmod(F.xxhash64("pmid"), F.coalesce("_files", F.lit(1))))
        append_table(dealt.select(*e.FACT_COLUMNS), f"{location}/evidence", EVIDENCE_PARTITIONS)
    finally:
        new.unpersist()


def refresh_entities(spark: SparkSession, location: str, facts: DataFrame | None = None) -> None:
    """Give ids to the names of ``facts`` (default: every stored fact) that have none yet.

    A load passes its batch's facts, all of them rather than only the new
    ones, so a rerun over the same lines also names the facts an interrupted
    earlier run stored, without scanning the whole stored table.
    """
    if facts is None:
        facts = spark.read.schema(schemas.EVIDENCE).parquet(f"{location}/evidence")
    stored = read_or_empty(spark, f"{location}/entities", schemas.ENTITIES)
    upserted = e.upsert_entities(stored, facts)
    fresh = upserted.join(stored.select("kind", "name"), on=["kind", "name"], how="left_anti")
    append_table(fresh, f"{location}/entities")


def store_rejects(spark: SparkSession, location: str, lines: DataFrame) -> None:
    stored = read_or_empty(spark, f"{location}/rejected_lines", REJECTS_SCHEMA)
    rejects = e.reject_evidence_lines(lines)
    fresh = rejects.join(stored.select("file_name", "line_no"), on=["file_name", "line_no"], how="left_anti")
    append_table(fresh, f"{location}/rejected_lines")


def load_evidence(lines: DataFrame, location: str) -> DataFrame:
    """Run the whole evidence load into ``location`` and return the stored facts.

    New facts and rejected lines are stored by two jobs that run side by
    side; entity ids are then given to the names of the batch's facts.
    """
    spark = lines.sparkSession
    # The batch's facts feed the comparison with the store, its partition keys and the entity
    # names; they are kept (spilling to disk as needed) so the lines are parsed once.
    facts = e.build_evidence(e.read_evidence_files(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            steps = [
                pool.submit(store_new_facts, spark, location, facts),
                pool.submit(store_rejects, spark, location, lines),
            ]
            for step in steps:
                step.result()
        refresh_entities(spark, location, facts)
    finally:
        facts.unpersist()
    return read_facts(spark, location)

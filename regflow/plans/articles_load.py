"""The articles table: parsed citation records, stored so that a page of ids reads few of them.

Records may arrive over several runs. A run appends the articles that are new or
come from a later record than the stored one, and readers take the latest
record of each id, so the order of the runs doesn't matter and a rerun adds nothing.

A Bloom filter on the id in each of the small row groups tells a reader which
groups can hold the ids it wants.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import literature as lit
from regflow.plans.evidence_load import read_or_empty

ARTICLES_SCHEMA = "pmid string, title string, abstract string, pubdate string, record_no bigint"
MALFORMED_SCHEMA = "record_no bigint, xml string, problem string"

ROW_GROUP_BYTES = 8 << 20
_LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#pmid": "true",
    "parquet.bloom.filter.expected.ndv#pmid": "20000",  # more ids than a row group holds
}


def read_articles(spark: SparkSession, location: str) -> DataFrame:
    """The latest record of each stored article. A filter on ``pmid`` reaches the scan."""
    return lit.latest_articles(read_or_empty(spark, f"{location}/articles", ARTICLES_SCHEMA))


def add_articles(records: DataFrame, location: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Parse citation records once, store their articles and set malformed records apart in ``malformed_citations``."""
    spark = records.sparkSession
    parsed = lit.parse_citations(records.select("record_no", "xml")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = read_or_empty(spark, f"{location}/malformed_citations", MALFORMED_SCHEMA).select("record_no")
        malformed = parsed.where("problem IS NOT NULL").select("record_no", "xml", "problem")
        malformed.join(known, "record_no", "left_anti").write.mode("append").parquet(f"{location}/malformed_citations")

        articles = lit.latest_articles(parsed.where("problem IS NULL")).alias("new")
        stored = read_or_empty(spark, f"{location}/articles", ARTICLES_SCHEMA).select("pmid", "record_no").alias("old")
        later = articles.join(stored, F.expr("new.pmid = old.pmid AND old.record_no >= new.record_no"), "left_anti")
        later.sortWithinPartitions("pmid").write.mode("append").options(**_LOOKUP_OPTIONS).option(
            "parquet.block.size", row_group_bytes).parquet(f"{location}/articles")
    finally:
        parsed.unpersist()


def load_articles(records: DataFrame, facts: DataFrame, location: str) -> DataFrame:
    """Store the articles and compare them with the evidence: ``pmid``, ``has_article`` and ``num_facts``.

    Ids without an article are those still to be fetched.
    """
    add_articles(records, location)
    stored = read_articles(records.sparkSession, location).select("pmid", F.lit(True).alias("stored"))
    cited = facts.groupBy("pmid").agg(F.count("*").alias("n"))
    return stored.join(cited, "pmid", "full").select(
        "pmid", F.coalesce("stored", F.lit(False)).alias("has_article"), F.coalesce("n", F.lit(0)).alias("num_facts"))

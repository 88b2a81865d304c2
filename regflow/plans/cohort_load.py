"""The cohort load: store patients, memberships, activities, expression values and box plots.

A table that already holds rows is left as it is, so a rerun adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.functions.text import nan_to_null
from regflow.operators import cohort as c
from regflow.sources.sinks import store_if_empty

# Stored tables and the columns their rows are sorted by inside each file.
COHORT_TABLES = {
    "patients": ("patient",),
    "regulon_patients": ("regulon", "patient"),
    "patient_activity": ("patient", "regulator"),
    "expression": ("ensembl_id", "patient"),
    "boxplots": ("regulon", "patient"),
}


def stored_cohort_counts(spark: SparkSession, location: str) -> DataFrame:
    """``table_name``, ``rows`` and ``unknown_patients``, the rows whose patient is not among the stored patients."""
    known = spark.read.parquet(f"{location}/patients").select("patient").distinct().withColumn("known", F.lit(True))

    def count(name: str) -> DataFrame:
        by_patient = spark.read.parquet(f"{location}/{name}").groupBy("patient").agg(F.count(F.lit(1)).alias("n"))
        unknown = F.lit(0) if name == "patients" else F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
        return by_patient.join(known, "patient", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), unknown.cast("long").alias("unknown_patients")
        ).select(F.lit(name).alias("table_name"), "rows", "unknown_patients")

    return reduce(DataFrame.unionByName, map(count, COHORT_TABLES))


def load_cohort(
    patients: DataFrame, regulon_patients: DataFrame, activity: DataFrame, expression_lines: DataFrame, regulon_genes: DataFrame,
    location: str,
) -> DataFrame:
    """Store the five cohort tables at ``location`` and return their counts.

    Missing activities (NaN) are stored as NULL and memberships once each.
    Rows that name an unknown patient are stored like the others. Box plots
    are built from the stored memberships and expression values.
    """
    spark = patients.sparkSession

    def store(name: str, rows: DataFrame) -> DataFrame:
        store_if_empty(rows.sortWithinPartitions(*COHORT_TABLES[name]), f"{location}/{name}")
        return spark.read.parquet(f"{location}/{name}")

    store("patients", patients)
    store("patient_activity", activity.withColumn("activity", nan_to_null("activity")))
    members = store("regulon_patients", c.memberships(regulon_patients))
    expression = store("expression", c.load_expression(expression_lines))
    store("boxplots", c.expression_boxplots(regulon_genes, members, expression))
    return stored_cohort_counts(spark, location)

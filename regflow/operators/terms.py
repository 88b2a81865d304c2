"""Search terms as a DataFrame, and alias expansion.

Terms may come as a Python list (a request) or as a DataFrame with a
``term`` column (a bulk lookup). A list is small by construction, so joins
against it may broadcast it; a DataFrame is left to the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default alias groups: each name stands for every name in its group.
DEFAULT_ALIASES: tuple[tuple[str, ...], ...] = (
    ("t(4;14)", "NSD2", "WHSC1"),
    ("t(11;14)", "CCND1"),
    ("t(14;16)", "MAF"),
    ("t(8;14)", "MYC"),
)


def as_terms(spark: SparkSession, terms: Iterable[str] | DataFrame) -> tuple[DataFrame, bool]:
    """Return ``(df, bounded)``: distinct terms in a ``term`` column, and whether the list was given inline."""
    if isinstance(terms, DataFrame):
        return terms.select(F.col("term").cast("string")).where(F.col("term").isNotNull()).distinct(), False
    values = sorted({t for t in terms if t is not None})
    df = spark.createDataFrame([(t,) for t in values], "term string")
    return df, True


def alias_table(spark: SparkSession, groups: Sequence[Sequence[str]] = DEFAULT_ALIASES) -> DataFrame:
    """Alias groups as ``(alias_group, name)`` rows."""
    rows = [(i, name) for i, group in enumerate(groups) for name in group]
    return spark.createDataFrame(rows, "alias_group int, name string")


def expand_terms(terms: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(term, name)``: a term in an alias group expands to every name of its groups, else to itself.

    Matching is exact and case-sensitive. The alias table is a short list
    supplied by the user, so it is broadcast.
    """
    small = F.broadcast(aliases)
    groups = terms.join(small, terms.term == small.name, "inner").select("term", "alias_group")
    expanded = groups.join(F.broadcast(aliases), on="alias_group", how="inner").select("term", "name")
    unaliased = terms.join(F.broadcast(aliases), terms.term == aliases.name, "left_anti").select(
        "term", F.col("term").alias("name")
    )
    return expanded.unionByName(unaliased).distinct()

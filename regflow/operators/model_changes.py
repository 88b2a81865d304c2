"""What a new network adds to, removes from or changes in an old one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.plans.model import NetworkModel

KEYS = ("regulon", "mutation", "regulator", "ensembl_id")


def _changes(name: str, old: DataFrame, new: DataFrame, keys: tuple[str, ...], value: Column) -> DataFrame:
    """Keys whose ``value`` (never NULL, one per key) is on one side only or differs; NaN equals NaN."""
    sides = old.select(*keys, value.alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(*keys, F.lit(None).alias("old"), value.alias("new")))
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return both.select(
        F.lit(name).alias("table_name"), *(F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in KEYS),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def compare_models(old: NetworkModel, new: NetworkModel) -> DataFrame:
    """One row per regulon, membership or edge that is ``added``, ``removed`` or ``changed`` between two networks.

    A mutation edge is changed if its set of roles is; repeated lines and the
    order of the results don't matter. Columns outside a table's key are NULL.
    """
    def roles(model: NetworkModel) -> DataFrame:
        return model.mutation_edges.groupBy("regulon", "mutation", "regulator").agg(F.sort_array(F.collect_set("mutation_role")).alias("roles"))

    parts = [
        _changes("regulons", old.regulons, new.regulons, ("regulon",), F.struct("hazard_ratio", "trans_program")),
        _changes("regulator_edges", old.regulator_edges, new.regulator_edges, ("regulon", "regulator"), F.struct("regulator_role")),
        _changes("regulon_genes", old.regulon_genes, new.regulon_genes, ("regulon", "ensembl_id"), F.lit(True)),
        _changes("mutation_edges", roles(old), roles(new), ("regulon", "mutation", "regulator"), F.struct("roles")),
    ]
    return reduce(DataFrame.unionByName, parts)

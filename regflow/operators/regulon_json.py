"""Regulon JSON documents: each maps regulon ids to genes and the two edges of the regulon's path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_SCHEMA = "map<string, struct<genes: array<string>, edge_1: array<string>, edge_2: array<string>>>"


def read_regulon_json(docs: DataFrame) -> DataFrame:
    """One row per (file, regulon id): genes as written (repeats kept) and the two edges.

    Documents that do not parse, or are followed by anything else, give no rows; the same id in two
    files gives two rows.
    """
    # As the only element of an array, a document cannot hide what follows it.
    whole = F.from_json(F.concat(F.lit("["), "content", F.lit("]")), f"array<{ENTRY_SCHEMA}>", {"mode": "PERMISSIVE"})
    parsed = docs.select("file_name", F.when(F.size(whole) == 1, whole[0]).alias("m"))
    entries = parsed.select("file_name", F.explode("m").alias("regulon_id", "v"))
    return entries.select("file_name", "regulon_id", "v.genes", "v.edge_1", "v.edge_2")


def json_entities(entries: DataFrame) -> DataFrame:
    """Distinct genes, mutations (``edge_1[0]``) and regulators (``edge_1[2]``, ``edge_2[0]``)."""
    genes = entries.select(F.lit("gene").alias("kind"), F.explode_outer("genes").alias("name"))
    muts = entries.select(F.lit("mutation").alias("kind"), F.get("edge_1", 0).alias("name"))
    regs1 = entries.select(F.lit("regulator").alias("kind"), F.get("edge_1", 2).alias("name"))
    regs2 = entries.select(F.lit("regulator").alias("kind"), F.get("edge_2", 0).alias("name"))
    union = genes.unionByName(muts).unionByName(regs1).unionByName(regs2)
    return union.where(F.col("name").isNotNull()).distinct()


def json_network(entries: DataFrame) -> DataFrame:
    """Network rows: ``member``, ``mutation_edge`` and ``regulator_edge`` records, distinct.

    The regulon id is opaque. Mutation-edge roles are written with ``-`` for ``_``.
    """
    none = F.lit(None).cast("string")
    members = entries.select(
        F.lit("member").alias("record"),
        F.col("regulon_id").alias("regulon"),
        F.explode("genes").alias("name"),
        none.alias("regulator"),
        none.alias("role"),
    ).where(F.col("name").isNotNull())
    mut_edges = entries.where(F.col("edge_1").isNotNull()).select(
        F.lit("mutation_edge").alias("record"),
        F.col("regulon_id").alias("regulon"),
        F.get("edge_1", 0).alias("name"),
        F.get("edge_1", 2).alias("regulator"),
        F.translate(F.get("edge_1", 1), "_", "-").alias("role"),
    )
    reg_edges = entries.where(F.col("edge_2").isNotNull()).select(
        F.lit("regulator_edge").alias("record"),
        F.col("regulon_id").alias("regulon"),
        none.alias("name"),
        F.get("edge_2", 0).alias("regulator"),
        F.get("edge_2", 1).alias("role"),
    )
    return members.unionByName(mut_edges).unionByName(reg_edges).distinct()


def json_model_tables(network: DataFrame) -> dict[str, DataFrame]:
    """The JSON network as model tables: regulons, memberships and both edge kinds.

    What the documents don't tell (hazard ratio, program, place in the results) is NULL.
    """
    rec = F.col("record")
    return {
        "regulons": network.select("regulon").distinct().select(
            "regulon", F.lit(None).cast("double").alias("hazard_ratio"), F.lit(None).cast("int").alias("trans_program")
        ),
        "regulon_genes": network.where(rec == "member").select("regulon", F.col("name").alias("ensembl_id")).distinct(),
        "mutation_edges": network.where(rec == "mutation_edge").select(
            "regulon", F.col("name").alias("mutation"), "regulator", F.col("role").alias("mutation_role")
        ).distinct().withColumn("row_ord", F.lit(None).cast("long")),
        "regulator_edges": network.where(rec == "regulator_edge").select(
            "regulon", "regulator", F.col("role").alias("regulator_role")
        ).distinct(),
    }

"""Build the causal-network model tables from causal-analysis result lines.

A results line is one mutation -> regulator -> regulon path with the
regulon's attributes repeated on it. "First" and "last" line mean smallest
and greatest ``row_ord`` (file order); they are taken with ``min_by`` and
``max_by``, which Spark combines map-side, so a regulon or regulator with
very many lines never lands whole in one task.

Repeated cells (a regulon's gene list or annotation lists repeat on each of
its lines) are deduplicated before they are exploded, so the explode works
per distinct cell instead of per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import nan_to_null, strip_ws, to_int_program, tokens

DOWN, UP = "down-regulates", "up-regulates"
ACTIVATES, REPRESSES = "activates", "represses"

# Kinds of regulon annotation and the results column each comes from.
LIST_ANNOTATIONS = {
    "drug": "drug_enrichment",
    "mechanism": "mechanism_enrichment",
    "hallmark": "hallmarks_enrichment",
    "lin_hallmark": "lin_hallmarks",
}

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def read_id_map(gene_ids: DataFrame) -> DataFrame:
    """One row per Ensembl id: the last line's symbol and the last Entrez id that is an integer.

    The symbol is taken from the greatest ``line_no`` even when NULL. The Entrez
    id comes from the greatest ``line_no`` whose stripped text is an optional
    sign and digits, written back as a plain decimal integer.
    """
    stripped = strip_ws("entrez")
    is_int = stripped.rlike(_INTEGER_TEXT)
    negative = stripped.startswith("-")
    magnitude = F.regexp_replace(F.regexp_replace(stripped, r"^[+-]", ""), r"^0+", "")
    canonical = F.when(magnitude == "", F.lit("0")).otherwise(
        F.when(negative, F.concat(F.lit("-"), magnitude)).otherwise(magnitude)
    )
    lines = gene_ids.select(
        "ensembl",
        "line_no",
        "preferred",
        F.when(F.coalesce(is_int, F.lit(False)), canonical).alias("entrez_clean"),
    )
    return lines.groupBy(F.col("ensembl").alias("ensembl_id")).agg(
        F.max_by("entrez_clean", F.when(F.col("entrez_clean").isNotNull(), F.col("line_no"))).alias("entrez_id"),
        F.max_by("preferred", "line_no").alias("preferred"),
    )


def build_mutations(raw: DataFrame) -> DataFrame:
    """Distinct mutation names, compared exactly."""
    return raw.select("mutation").distinct()


def _gene_tokens(raw: DataFrame, *keys: str) -> DataFrame:
    cells = raw.select(*keys, "regulon_genes").distinct()
    exploded = cells.select(*keys, F.explode(tokens("regulon_genes", ",", trim=True)).alias("ensembl_id"))
    return exploded.distinct()


def build_genes(raw: DataFrame, id_map: DataFrame) -> DataFrame:
    """Every gene named in a regulon gene list, with its Entrez id and symbol when mapped."""
    genes = _gene_tokens(raw)
    return genes.join(id_map, on="ensembl_id", how="left").select("ensembl_id", "entrez_id", "preferred")


def genes_of_members(regulon_genes: DataFrame, id_map: DataFrame) -> DataFrame:
    """The gene table from a membership table: every member gene once, with its ids when mapped.

    Equal to ``build_genes`` over the results the membership came from, and
    cheaper: the membership holds each (regulon, gene) once, where the results
    repeat every gene list on each of a regulon's lines.
    """
    genes = regulon_genes.select("ensembl_id").distinct()
    return genes.join(id_map, on="ensembl_id", how="left").select("ensembl_id", "entrez_id", "preferred")


def build_regulators(raw: DataFrame) -> DataFrame:
    """One row per regulator with the hazard ratio of its last line."""
    return raw.groupBy("regulator").agg(F.max_by("hazard_ratio", "row_ord").alias("hazard_ratio"))


def program_of_last_line(raw: DataFrame) -> DataFrame:
    """Per regulon, the program written on its last line, as an integer (NULL if not a number)."""
    return raw.groupBy("regulon").agg(
        F.max_by(to_int_program("trans_program"), "row_ord").alias("trans_program")
    )


def build_regulons(raw: DataFrame) -> DataFrame:
    """One row per regulon: hazard ratio of its first line, program of its last line."""
    return raw.groupBy("regulon").agg(
        F.min_by("hazard_ratio", "row_ord").alias("hazard_ratio"),
        F.max_by(to_int_program("trans_program"), "row_ord").alias("trans_program"),
    )


def update_programs(stored_regulons: DataFrame, raw: DataFrame) -> DataFrame:
    """Set stored regulons' programs from a new results table.

    A regulon takes the program of its last new line when that is not NULL and
    keeps its stored one otherwise. Hazards never change; regulons that only
    appear in the new results are not added.
    """
    latest = program_of_last_line(raw).withColumnRenamed("trans_program", "new_program")
    return stored_regulons.join(latest, on="regulon", how="left").select(
        "regulon",
        "hazard_ratio",
        F.coalesce("new_program", "trans_program").cast("int").alias("trans_program"),
    )


def mutation_role(edge: str = "mutation_regulator_edge"):
    """``down-regulates`` for a negative edge weight; zero, NULL and NaN mean ``up-regulates``."""
    return F.when(nan_to_null(edge) < 0, F.lit(DOWN)).otherwise(F.lit(UP))


def regulator_role(corr: str = "spearman_r"):
    """``activates`` for a positive correlation; zero, NULL and NaN mean ``represses``."""
    return F.when(nan_to_null(corr) > 0, F.lit(ACTIVATES)).otherwise(F.lit(REPRESSES))


def build_mutation_edges(raw: DataFrame) -> DataFrame:
    """One mutation -> regulator edge per line, repeated lines kept."""
    return raw.select("row_ord", "regulon", "mutation", "regulator", mutation_role().alias("mutation_role"))


def build_regulator_edges(raw: DataFrame) -> DataFrame:
    """One regulator -> regulon edge per pair, labelled from the pair's first line.

    The aggregate carries a boolean (is the correlation positive) rather than
    the label text, so its buffer is fixed-width and Spark hash-aggregates it
    instead of sorting every results line by pair.
    """
    positive = F.coalesce(nan_to_null("spearman_r") > 0, F.lit(False))
    firsts = raw.groupBy("regulon", "regulator").agg(F.min_by(positive, "row_ord").alias("_positive"))
    return firsts.select(
        "regulon",
        "regulator",
        F.when(F.col("_positive"), F.lit(ACTIVATES)).otherwise(F.lit(REPRESSES)).alias("regulator_role"),
    )


def build_regulon_genes(raw: DataFrame) -> DataFrame:
    """Regulon membership: union of the gene lists on all of a regulon's lines."""
    return _gene_tokens(raw, "regulon")


def build_regulon_annotations(raw: DataFrame) -> DataFrame:
    """Distinct (regulon, kind, name, pval) drug, mechanism, hallmark and target-class annotations.

    List cells are split on commas with tokens kept as written (empty ones
    dropped) and no p-value. The target class is one unsplit value with its
    p-value, so two p-values of a regulon give two rows.
    """
    parts = []
    for kind, column in LIST_ANNOTATIONS.items():
        cells = raw.select("regulon", F.col(column).alias("cell")).where(F.col("cell").isNotNull()).distinct()
        parts.append(
            cells.select(
                "regulon",
                F.lit(kind).alias("kind"),
                F.explode(F.filter(F.split("cell", ",", -1), lambda t: F.length(t) > 0)).alias("name"),
                F.lit(None).cast("double").alias("pval"),
            )
        )
    parts.append(
        raw.where(F.col("target_class").isNotNull()).select(
            "regulon",
            F.lit("target_class").alias("kind"),
            F.col("target_class").alias("name"),
            nan_to_null("target_class_pval").alias("pval"),
        )
    )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.distinct()


def build_names(regulators: DataFrame, mutations: DataFrame, genes: DataFrame) -> DataFrame:
    """Every name a search may complete: ``source_rank``, ``source``, ``name``, and ``key``, the name in lower case."""
    sources = [
        (1, "regulator", regulators, "regulator"), (2, "mutation", mutations, "mutation"),
        (3, "gene_symbol", genes.where(F.col("preferred").isNotNull()), "preferred"), (4, "ensembl_id", genes, "ensembl_id"),
    ]
    parts = [df.select(F.lit(rank).alias("source_rank"), F.lit(source).alias("source"), F.col(column).alias("name"))
             for rank, source, df, column in sources]
    return reduce(DataFrame.unionByName, parts).withColumn("key", F.lower("name"))

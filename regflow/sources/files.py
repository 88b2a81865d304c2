"""Readers for the raw text files the tables come from.

These read the formats a lab hands over (tab-separated results, id maps,
one-record-per-line text) and give the same columns as the Parquet inputs,
so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.functions.text import nan_to_null

# Header names of the causal-analysis results file and our column names.
CAUSAL_RESULTS_COLUMNS = {
    "Mutation": "mutation",
    "Regulator": "regulator",
    "Regulon": "regulon",
    "MutationRegulatorEdge": "mutation_regulator_edge",
    "RegulatorRegulon_Spearman_R": "spearman_r",
    "TranscriptionalProgram": "trans_program",
    "HazardRatio": "hazard_ratio",
    "RegulonGenes": "regulon_genes",
    "DrugEnrichment": "drug_enrichment",
    "HallmarksEnrichment": "hallmarks_enrichment",
    "LinHallmarks": "lin_hallmarks",
    "TargetClassEnrichment": "target_class",
    "TargetClass_p-value": "target_class_pval",
    "MechanismOfActionEnrichment": "mechanism_enrichment",
    "HazardRatioPval": "hazard_ratio_pval",
}
_DOUBLE_COLUMNS = {"mutation_regulator_edge", "spearman_r", "hazard_ratio", "target_class_pval", "hazard_ratio_pval"}


def _with_source_order(df: DataFrame, name: str, per_file: bool = False, headers: int = 0) -> DataFrame:
    """Number rows from 0 in file order, over all files (by name) or within each.

    A task reads a split of a file from top to bottom, so a row's place in its
    split is known at once. Counting the rows of each split then tells how many
    come before it; no row is sorted or moved, as these counts, one row for
    each split, are broadcast to the rows. The first ``headers`` rows of
    each file don't count; they get NULL. ``_file`` names a row's file.
    """
    tagged = df.select(
        *[c for c in df.columns if c != "_metadata"], F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_place"))
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    skipped = F.when(F.row_number().over(Window.partitionBy("_file").orderBy("_block")) == 1, headers).otherwise(0)
    order = Window.partitionBy("_file").orderBy("_block") if per_file else Window.orderBy("_file", "_block")
    before = F.coalesce(F.sum(F.col("_n") - F.col("_skipped")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = splits.withColumn("_skipped", skipped).select("_file", "_block", "_first", "_skipped", before.alias("_before"))
    place = F.col("_place") - F.col("_first") - F.col("_skipped")
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_block"]).withColumn(name, F.when(place >= 0, F.col("_before") + place))
    return numbered.drop("_block", "_place", "_first", "_skipped", "_before")


def read_causal_results_tsv(spark: SparkSession, path: str, line_breaks_in_cells: bool = True) -> DataFrame:
    """Read causal-analysis result TSVs into the ``causal_results`` columns.

    Columns are found by the names in each file's first line, in any order.
    Text stays as it is, empty cells and NaN become NULL, and ``row_ord`` numbers
    the other lines from 0, files in name order. A quoted cell may hold tabs,
    doubled quotes and line breaks. Files whose cells hold no line breaks can
    be read in several splits each: set ``line_breaks_in_cells`` to False.
    """
    raw = spark.read.options(sep="\t", inferSchema=False, escape='"', multiLine=line_breaks_in_cells).csv(path)
    lines = _with_source_order(raw.select(F.array(*raw.columns).alias("cells"), F.col("_metadata")), "row_ord", headers=1)
    # Where each column stands: one row per file, broadcast. A join that moved the lines would bring all of a file's to one task.
    places = F.broadcast(lines.where("row_ord IS NULL").select("_file", *(
        (F.array_position("cells", header) - 1).cast("int").alias(f"_{name}") for header, name in CAUSAL_RESULTS_COLUMNS.items())))
    rows = lines.where("row_ord IS NOT NULL").join(places, "_file")

    def cell(name: str) -> Column:
        text = F.nullif(F.get("cells", F.col(f"_{name}")), F.lit(""))
        return (nan_to_null(text.try_cast("double")) if name in _DOUBLE_COLUMNS else text).alias(name)

    return rows.select("row_ord", *map(cell, CAUSAL_RESULTS_COLUMNS.values()))


def read_id_map_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a gene id map TSV (``ensembl``, ``entrez``, ``preferred``) with file-order line numbers."""
    raw = spark.read.option("sep", "\t").option("header", True).csv(path)
    typed = raw.select(
        F.col("ensembl").cast("string"),
        F.col("entrez").cast("string"),
        F.col("preferred").cast("string"),
        F.col("_metadata"),
    )
    ordered = _with_source_order(typed, "line_no")
    return ordered.withColumn("line_no", F.col("line_no") + 1).select("line_no", "ensembl", "entrez", "preferred")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)``; ``line_no`` counts from 0 within each file."""
    raw = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata"))
    ordered = _with_source_order(raw, "line_no", per_file=True)
    return ordered.select(F.col("_file").alias("file_name"), "line_no", "line")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read whole files (one JSON document each) as ``(file_name, content)``, one row per file.

    ``path`` may be a folder or a glob such as ``/data/regulons/*.json``; each
    file becomes one row, so the documents are spread over tasks file by file.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))

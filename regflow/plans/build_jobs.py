"""Model-building steps and the network load as jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.operators import network_build as nb
from regflow.plans import network_load
from regflow.session import fresh_dir, stable_dir
from regflow.sources.files import read_causal_results_tsv
from regflow.sources.tables import read_input


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "causal_results")


def read_id_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gene id map resolved to one Entrez id and one symbol per Ensembl id, last line winning."""
    return nb.read_id_map(read_input(spark, data_dir, "gene_ids"))


def build_mutations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mutation names of the causal results."""
    return nb.build_mutations(_raw(spark, data_dir))


def build_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gene named in a regulon gene list, with its Entrez id and symbol when mapped."""
    id_map = nb.read_id_map(read_input(spark, data_dir, "gene_ids"))
    return nb.build_genes(_raw(spark, data_dir), id_map)


def build_regulators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per regulator with the hazard ratio of its last results line."""
    return nb.build_regulators(_raw(spark, data_dir))


def build_regulons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per regulon: hazard ratio of its first line, program of its last line."""
    return nb.build_regulons(_raw(spark, data_dir))


def build_mutation_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mutation-to-regulator edge per results line, repeated lines kept, labelled by direction."""
    return nb.build_mutation_edges(_raw(spark, data_dir))


def build_regulator_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regulator-to-regulon edge per pair, labelled from the pair's first line."""
    return nb.build_regulator_edges(_raw(spark, data_dir))


def build_regulon_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regulon membership: the union of the gene lists on all lines of each regulon."""
    return nb.build_regulon_genes(_raw(spark, data_dir))


def build_regulon_annotations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug, mechanism, hallmark and target-class annotations of each regulon."""
    return nb.build_regulon_annotations(_raw(spark, data_dir))


def load_causal_network_job(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Load the model for ``data_dir`` into its own store folder; reruns find the tables and skip them.

    ``results`` names tab-separated results files to start from instead of the results table.
    """
    location = stable_dir(spark, "network_model", data_dir, *([results] if results else []))
    raw = read_causal_results_tsv(spark, results) if results else _raw(spark, data_dir)
    return network_load.load_causal_network(raw, read_input(spark, data_dir, "gene_ids"), location)


def update_programs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a model in a new folder of this run, then reload its programs from the same results."""
    location = fresh_dir(spark, "update_programs")
    raw = _raw(spark, data_dir)
    network_load.load_causal_network(raw, read_input(spark, data_dir, "gene_ids"), location)
    return network_load.update_programs(spark, location, raw)

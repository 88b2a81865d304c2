"""Gene annotation, regulon JSON and flow export as jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow import schemas
from regflow.operators import network as q
from regflow.operators import proteins as p
from regflow.operators import regulon_json as rj
from regflow.plans.model import NetworkModel
from regflow.plans.network_jobs import DEFAULT_GENE_TERMS
from regflow.session import fresh_dir
from regflow.sources.sinks import export_json
from regflow.sources.tables import read_input


def extract_protein_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract function texts, store the protein functions table and return it as stored."""
    location = fresh_dir(spark, "protein_functions") + "/protein_functions"
    functions = p.extract_protein_functions(read_input(spark, data_dir, "protein_xml"))
    # Sorted by protein id inside each file, so a lookup by id reads few row groups.
    functions.sortWithinPartitions("uniprot_id").write.parquet(location)
    return spark.read.parquet(location)


def _annotated(spark: SparkSession, data_dir: str, model: NetworkModel) -> DataFrame:
    return p.annotate_genes(
        model.genes,
        read_input(spark, data_dir, "gene_xrefs"),
        p.extract_protein_functions(read_input(spark, data_dir, "protein_xml")),
    )


def annotate_genes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gene of the model with its description, first protein id and that protein's function text."""
    return _annotated(spark, data_dir, NetworkModel.from_inputs(spark, data_dir))


def gene_info_job(spark: SparkSession, data_dir: str, terms=DEFAULT_GENE_TERMS) -> DataFrame:
    """Gene lookup for many terms at once: the resolved gene with its description and protein function."""
    model = NetworkModel.from_inputs(spark, data_dir)
    resolved = q.resolve_genes(model, terms)
    annotated = p.annotate_genes_for(
        resolved,
        model.genes,
        read_input(spark, data_dir, "gene_xrefs"),
        read_input(spark, data_dir, "protein_xml"),
    )
    return p.gene_info(resolved, annotated)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rj.read_regulon_json(read_input(spark, data_dir, "regulon_json"))


def read_regulon_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per regulon id of every regulon JSON document, with its genes and two edges."""
    return _entries(spark, data_dir)


def json_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genes, mutations and regulators named in the regulon JSON documents."""
    return rj.json_entities(_entries(spark, data_dir))


def json_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build network rows from the JSON documents, store them as model tables, return the rows."""
    network = rj.json_network(_entries(spark, data_dir))
    location = fresh_dir(spark, "json_network")
    network.write.parquet(f"{location}/network_rows")
    stored = spark.read.parquet(f"{location}/network_rows")
    for name, table in rj.json_model_tables(stored).items():
        table.write.parquet(f"{location}/{name}")
    return stored


def export_flows_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the causal flows as JSON lines with NULL fields kept and read them back."""
    location = fresh_dir(spark, "export_flows_json") + "/flows_json"
    export_json(q.causal_flows(NetworkModel.from_inputs(spark, data_dir)), location)
    return spark.read.schema(schemas.FLOWS).json(location)

"""Network queries as jobs over an input folder: ``job(spark, data_dir)``.

Each job reads the input tables it needs from ``data_dir``, builds the model
lazily and returns the query's DataFrame. If the session names a stored model
in ``regflow.model.dir``, the network tables are read from there instead. Parameters default to "all keys";
searches default to the hot names of the myeloma domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.operators import network as q
from regflow.plans.model import NetworkModel
from regflow.session import fresh_dir

# Names searched by default: the common myeloma translocations, their genes,
# a lower-case variant and a name that is not in any model.
DEFAULT_SEARCH_TERMS = ("t(4;14)", "WHSC1", "CCND1", "t(14;16)", "MYC", "nsd2", "no-such-name")


# Session setting: folder of a model that load_causal_network stored.
MODEL_CONF = "regflow.model.dir"


def _model(spark: SparkSession, data_dir: str) -> NetworkModel:
    location = spark.conf.get(MODEL_CONF, None)
    return NetworkModel.from_store(spark, location, data_dir) if location else NetworkModel.from_inputs(spark, data_dir)


def causal_flows_job(spark: SparkSession, data_dir: str, program: int | None = None) -> DataFrame:
    """Compute every causal flow, store the flows table and return it as stored."""
    flows = q.causal_flows(_model(spark, data_dir), program)
    location = fresh_dir(spark, "causal_flows") + "/flows"
    # Sorted by regulon inside each file, so one regulon's flows are read from few row groups.
    flows.sortWithinPartitions("regulon", "row_ord").write.parquet(location)
    return spark.read.parquet(location)


def program_flows_job(spark: SparkSession, data_dir: str, program: int | None = None) -> DataFrame:
    """Causal flows grouped under their transcriptional program (one program when given)."""
    return q.program_flows(_model(spark, data_dir), program)


def search_flows_job(spark: SparkSession, data_dir: str, terms=DEFAULT_SEARCH_TERMS) -> DataFrame:
    """Flows whose mutation or regulator symbol is one of the terms or their aliases."""
    return q.search_flows(_model(spark, data_dir), terms)


def search_flows_by_gene_job(spark: SparkSession, data_dir: str, terms=DEFAULT_SEARCH_TERMS) -> DataFrame:
    """Flows whose regulon holds a gene whose symbol is one of the terms or their aliases."""
    return q.search_flows_by_gene(_model(spark, data_dir), terms)


def regulon_profiles_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Full profile of every regulon (or one), one row per listed item."""
    return q.regulon_profiles(_model(spark, data_dir), regulon)


def list_regulons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regulon and its hazard ratio."""
    return q.list_regulons(_model(spark, data_dir))


def mutation_targets_job(spark: SparkSession, data_dir: str, mutation: str | None = None) -> DataFrame:
    """Per mutation edge: regulator, display name, regulon, role, regulon hazard and program."""
    return q.mutation_targets(_model(spark, data_dir), mutation)


def regulator_targets_job(spark: SparkSession, data_dir: str, regulator: str | None = None) -> DataFrame:
    """Per regulator path: regulator hazard and symbol, regulon, role, regulon hazard, mutation, program."""
    return q.regulator_targets(_model(spark, data_dir), regulator)


def program_regulons_job(spark: SparkSession, data_dir: str, program: int | None = None) -> DataFrame:
    """Regulons of each program with gene and mutation-edge counts and the program's regulon count."""
    return q.program_regulons(_model(spark, data_dir), program)


def program_genes_job(spark: SparkSession, data_dir: str, program: int | None = None) -> DataFrame:
    """Distinct genes of each program, through regulon membership, with the program's gene count."""
    return q.program_genes(_model(spark, data_dir), program)


def model_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting regulons, regulators, mutations, patients, flows and programs."""
    return q.model_summary(_model(spark, data_dir))


# Terms classified by default: each kind of name, case variants, programs and misses.
DEFAULT_CLASSIFY_TERMS = (
    "Pr-1", "Pr-2", "Pr-999", "pr-1", "t(4;14)", "NSD2", "nsd2", "R-1", "r-1",
    "ENSG00000100001", "ensg00000100002", "1002", "MYC", "no-such-name",
)


def classify_terms_job(spark: SparkSession, data_dir: str, terms=DEFAULT_CLASSIFY_TERMS) -> DataFrame:
    """For each term, whether it names a program, regulator, mutation, regulon or gene."""
    return q.classify_terms(_model(spark, data_dir), terms)


def complete_terms_job(spark: SparkSession, data_dir: str, prefix: str = "t(") -> DataFrame:
    """Autocomplete: model names starting with the prefix, in source and name order."""
    return q.complete_terms(_model(spark, data_dir), prefix)


# Gene lookups by default: symbols, Ensembl ids and Entrez ids in mixed case, and a miss.
DEFAULT_GENE_TERMS = ("NSD2", "myc", "ENSG00000100003", "ensg00000100010", "1002", "1041", "no-such-gene")


def resolve_genes_job(spark: SparkSession, data_dir: str, terms=DEFAULT_GENE_TERMS) -> DataFrame:
    """For each term, the first gene whose Entrez id, Ensembl id or symbol equals it."""
    return q.resolve_genes(_model(spark, data_dir), terms)


def regulons_for_genes_job(spark: SparkSession, data_dir: str, terms=DEFAULT_GENE_TERMS) -> DataFrame:
    """Regulons, with hazard ratios, holding a gene given by any of its ids."""
    return q.regulons_for_genes(_model(spark, data_dir), terms)


def regulon_graph_nodes_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Nodes of each regulon's network drawing: the regulon, its regulators and their mutations."""
    return q.regulon_graph_nodes(_model(spark, data_dir), regulon)


def regulon_graph_edges_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Numbered edges of each regulon's network drawing, regulator edges first."""
    return q.regulon_graph_edges(_model(spark, data_dir), regulon)

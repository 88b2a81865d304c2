"""The network model: a bundle of lazily built DataFrames.

``NetworkModel.from_inputs`` derives every table from the raw results and
gene id map; ``NetworkModel.from_store`` reads tables a load job stored.
Queries take the bundle and touch only the tables they need, so Catalyst
prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from regflow.operators import network_build as nb
from regflow.sources.buckets import BUCKETED_TABLES, read_buckets
from regflow.sources.tables import read_input


def read_model_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A stored model table."""
    if name in BUCKETED_TABLES:
        return read_buckets(spark, location, name)
    return spark.read.parquet(f"{location}/{name}")


MODEL_TABLES = (
    "id_map",
    "mutations",
    "genes",
    "regulators",
    "regulons",
    "mutation_edges",
    "regulator_edges",
    "regulon_genes",
    "regulon_annotations",
)


@dataclass
class NetworkModel:
    """Model tables keyed by name; missing ones are built from ``raw`` and ``gene_ids`` on first use."""

    raw: DataFrame | None = None
    gene_ids: DataFrame | None = None
    stored: dict[str, DataFrame] = field(default_factory=dict)
    patients_df: DataFrame | None = None
    regulon_patients_df: DataFrame | None = None
    patient_activity_df: DataFrame | None = None

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> "NetworkModel":
        return cls(
            raw=read_input(spark, data_dir, "causal_results"),
            gene_ids=read_input(spark, data_dir, "gene_ids"),
            patients_df=read_input(spark, data_dir, "patients"),
            regulon_patients_df=read_input(spark, data_dir, "regulon_patients"),
            patient_activity_df=read_input(spark, data_dir, "patient_activity"),
        )

    @classmethod
    def from_store(cls, spark: SparkSession, location: str, data_dir: str | None = None) -> "NetworkModel":
        stored = {}
        for name in (*MODEL_TABLES, "names"):
            try:
                stored[name] = read_model_table(spark, location, name)
            except AnalysisException as error:
                # A store may hold some of the tables; asking for another one fails then.
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        model = cls(stored=stored)
        if data_dir:
            model.patients_df = read_input(spark, data_dir, "patients")
            model.regulon_patients_df = read_input(spark, data_dir, "regulon_patients")
            model.patient_activity_df = read_input(spark, data_dir, "patient_activity")
        return model

    def _get(self, name: str, build) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if self.raw is None and name != "names":
            raise ValueError(f"model table {name!r} is neither stored nor buildable")
        return build()

    @cached_property
    def id_map(self) -> DataFrame:
        return self._get("id_map", lambda: nb.read_id_map(self.gene_ids))

    @cached_property
    def mutations(self) -> DataFrame:
        return self._get("mutations", lambda: nb.build_mutations(self.raw))

    @cached_property
    def genes(self) -> DataFrame:
        return self._get("genes", lambda: nb.build_genes(self.raw, self.id_map))

    @cached_property
    def regulators(self) -> DataFrame:
        return self._get("regulators", lambda: nb.build_regulators(self.raw))

    @cached_property
    def regulons(self) -> DataFrame:
        return self._get("regulons", lambda: nb.build_regulons(self.raw))

    @cached_property
    def mutation_edges(self) -> DataFrame:
        return self._get("mutation_edges", lambda: nb.build_mutation_edges(self.raw))

    @cached_property
    def regulator_edges(self) -> DataFrame:
        return self._get("regulator_edges", lambda: nb.build_regulator_edges(self.raw))

    @cached_property
    def regulon_genes(self) -> DataFrame:
        return self._get("regulon_genes", lambda: nb.build_regulon_genes(self.raw))

    @cached_property
    def regulon_annotations(self) -> DataFrame:
        return self._get("regulon_annotations", lambda: nb.build_regulon_annotations(self.raw))

    @cached_property
    def names(self) -> DataFrame:
        return self._get("names", lambda: nb.build_names(self.regulators, self.mutations, self.genes))

    @property
    def patients(self) -> DataFrame:
        if self.patients_df is None:
            raise ValueError("model has no patients table")
        return self.patients_df

    @property
    def regulon_patients(self) -> DataFrame:
        if self.regulon_patients_df is None:
            raise ValueError("model has no regulon_patients table")
        return self.regulon_patients_df

    @property
    def patient_activity(self) -> DataFrame:
        if self.patient_activity_df is None:
            raise ValueError("model has no patient_activity table")
        return self.patient_activity_df

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

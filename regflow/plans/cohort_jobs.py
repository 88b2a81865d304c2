"""Cohort queries as jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.operators import cohort as c
from regflow.operators import network_build as nb
from regflow.plans import cohort_load
from regflow.session import fresh_dir, stable_dir
from regflow.sources.tables import read_input


def _expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.load_expression(read_input(spark, data_dir, "expression_lines"))


def load_expression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the expression matrix, store the long table and return it as stored."""
    location = fresh_dir(spark, "load_expression") + "/expression"
    # Sorted by gene inside each file, so a lookup by gene reads few row groups.
    _expression(spark, data_dir).sortWithinPartitions("ensembl_id", "patient").write.parquet(location)
    return spark.read.parquet(location)


def _boxplots(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    return c.expression_boxplots(
        nb.build_regulon_genes(read_input(spark, data_dir, "causal_results")),
        read_input(spark, data_dir, "regulon_patients"),
        _expression(spark, data_dir),
        regulon,
    )


def expression_boxplots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the box plots, store the boxplots table and return it as stored."""
    location = fresh_dir(spark, "expression_boxplots") + "/boxplots"
    # Sorted by regulon inside each file, so one regulon's box plots are read from few row groups.
    _boxplots(spark, data_dir).sortWithinPartitions("regulon", "patient").write.parquet(location)
    return spark.read.parquet(location)


def boxplot_series_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Box plots of each regulon's member patients, ranked by ascending median (one regulon when given)."""
    # Ranking reads its rows twice. All box plots are stored first, so that they are computed once.
    boxplots = expression_boxplots_job(spark, data_dir) if regulon is None else _boxplots(spark, data_dir, regulon)
    return c.boxplot_series(boxplots, regulon)


def patient_profiles_job(spark: SparkSession, data_dir: str, patient: str | None = None) -> DataFrame:
    """Each patient's survival, status, age, sex code and regulator activities (one patient when given)."""
    return c.patient_profiles(
        read_input(spark, data_dir, "patients"), read_input(spark, data_dir, "patient_activity"), patient
    )


def _cohort(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    return c.regulon_cohort(
        read_input(spark, data_dir, "regulon_patients"), read_input(spark, data_dir, "patients"), regulon
    )


def regulon_cohort_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Member patients of each regulon with their survival, status, age and sex."""
    return _cohort(spark, data_dir, regulon)


def cohort_survival_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Non-missing survival times of each regulon's member patients."""
    return c.cohort_survival(_cohort(spark, data_dir, regulon))


def cohort_ages_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Non-missing ages of each regulon's member patients, in whole years."""
    return c.cohort_ages(_cohort(spark, data_dir, regulon))


def age_shares_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Share of each regulon's members aged up to 45, 46 to 65 and over 65."""
    return c.age_shares(_cohort(spark, data_dir, regulon))


def sex_shares_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Share of male and female patients among each regulon's members with a sex code."""
    return c.sex_shares(_cohort(spark, data_dir, regulon))


def survival_shares_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Share of each regulon's members with survival below 500, 500 to 1000 and over 1000 days."""
    return c.survival_shares(_cohort(spark, data_dir, regulon))


def cohort_status_job(spark: SparkSession, data_dir: str, regulon: str | None = None) -> DataFrame:
    """Age, sex and survival shares of every regulon in one table."""
    return c.cohort_status(_cohort(spark, data_dir, regulon))


def load_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five cohort tables and count their rows, and those that name unknown patients; reruns add nothing."""
    inputs = [read_input(spark, data_dir, name) for name in ("patients", "regulon_patients", "patient_activity", "expression_lines")]
    genes = nb.build_regulon_genes(read_input(spark, data_dir, "causal_results"))
    return cohort_load.load_cohort(*inputs, genes, stable_dir(spark, "cohort", data_dir))

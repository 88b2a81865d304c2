"""Scans of the raw input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow import schemas


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its explicit schema.

    Doubles have NaN turned into NULL for the causal results, so that
    ``x > 0`` and ``x < 0`` tests behave as the loader expects.
    """
    schema = schemas.INPUTS[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if name == "causal_results":
        for col in ("mutation_regulator_edge", "spearman_r", "hazard_ratio", "target_class_pval", "hazard_ratio_pval"):
            df = df.withColumn(col, F.when(~F.isnan(col), F.col(col)))
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, data_dir, name) for name in names}

"""Cohort statistics on small hand-built cohorts, including the band edges."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

PATIENTS = "patient string, pfs_survival double, pfs_status int, age double, sex int"


def _shares(df):
    return {(r["bucket"]): round(r["share"], 12) for r in df.collect()}


def test_one_regulon_box_plots_equal_the_filtered_full_run(spark):
    import os

    from regflow.plans import cohort_jobs
    from tests.conftest import data_root, spark_rows

    data_dir = os.path.join(data_root(), "sf0.01")
    full = cohort_jobs.boxplot_series_job(spark, data_dir)
    regulons = [r[0] for r in full.select("regulon").distinct().orderBy("regulon").limit(3).collect()]
    for regulon in regulons:
        one = cohort_jobs.boxplot_series_job(spark, data_dir, regulon=regulon)
        assert spark_rows(one) == spark_rows(full.where(F.col("regulon") == regulon))

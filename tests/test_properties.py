"""Properties over the input tables: shares sum to one, pages tile a result, partitioning does not matter."""

import math
import os

import pytest
from pyspark.sql import functions as F

from regflow.operators import literature as lit
from regflow.plans import cohort_jobs, literature_jobs, network_jobs
from tests.conftest import data_root, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_and_survival_shares_sum_to_one(spark, folder):
    status = cohort_jobs.cohort_status_job(spark, os.path.join(data_root(), folder))
    sums = status.where(F.col("measure") != "sex").groupBy("regulon", "measure").agg(F.sum("share").alias("s"))
    values = [r["s"] for r in sums.collect()]
    assert values and all(math.isclose(v, 1.0, rel_tol=1e-12) for v in values)
    sex = status.where(F.col("measure") == "sex").groupBy("regulon").agg(F.sum("share").alias("s"))
    assert all(r["s"] <= 1.0 + 1e-12 for r in sex.collect())


def test_pages_cover_a_result_exactly_once(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    ev = literature_jobs.facts(spark, data_dir)
    ids = lit.disease_mutation_term_pmids(ev, literature_jobs.HR, literature_jobs.MUTATION).cache()
    total = ids.count()
    size = 7
    assert total > size
    seen = []
    for page in range(1, total // size + 3):
        rows = lit.page_pmids(ids, page, size).collect()
        assert len(rows) <= size and all(r["total"] == total for r in rows)
        seen += [(r["position"], r["branch"], r["pmid"]) for r in rows]
    assert sorted(p for p, _, _ in seen) == list(range(1, total + 1))
    assert sorted((b, p) for _, b, p in seen) == sorted(tuple(r) for r in ids.collect())
    ids.unpersist()


@pytest.mark.parametrize("job", [
    network_jobs.regulon_graph_edges_job, cohort_jobs.boxplot_series_job, literature_jobs.vocabularies_job,
    literature_jobs.page_pmids_job, network_jobs.complete_terms_job,
])
def test_results_do_not_depend_on_partition_count(spark, job):
    data_dir = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(spark_rows(job(spark, data_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]

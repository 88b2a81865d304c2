"""Plan checks: no Python UDFs or Cartesian products, and filters reach the Parquet scans."""

import re

import pytest

from regflow.operators import literature as lit
from regflow.plans import cohort_jobs, evidence_load, literature_jobs, network_jobs
from regflow.sources.tables import read_input


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    network_jobs.causal_flows_job, network_jobs.regulon_profiles_job, network_jobs.search_flows_job,
    cohort_jobs.expression_boxplots_job, cohort_jobs.cohort_status_job, literature_jobs.all_term_counts_job,
    literature_jobs.term_documents_job, literature_jobs.entity_index_job,
])
def test_no_python_or_cartesian_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_stored_evidence_lookups_prune_partitions(spark, sf0001, scratch_dir):
    evidence_load.load_evidence(read_input(spark, sf0001, "evidence_lines"), scratch_dir)
    ev = evidence_load.read_facts(spark, scratch_dir)
    plan = _plan(lit.pair_pmids(ev, "mutation_regulator", 2, left="t(4;14)"))
    partition_filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "relation" in partition_filters and "hr" in partition_filters


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(network_jobs.list_regulons_job(spark, sf0001))
    assert "ReadSchema: struct<row_ord:bigint,regulon:string,hazard_ratio:double>" in plan


def test_new_facts_read_only_the_touched_stored_partitions(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from regflow.operators import evidence as e

    lines = read_input(spark, sf0001, "evidence_lines")
    evidence_load.load_evidence(lines, scratch_dir)
    one_file = lines.where(F.col("file_name").endswith("Mut_MM_HR_3.txt"))
    stored = evidence_load.read_facts(spark, scratch_dir)
    df = e.new_evidence(stored, e.build_evidence(e.read_evidence_files(one_file)))
    assert df.count() == 0
    assert "dynamicpruning" in _plan(df).lower()


def test_flows_do_not_move_to_their_regulators(spark, sf0001):
    """Half of all lines may name one regulator, so names come to the flows, however large the tables are."""
    from regflow.operators.network import causal_flows
    from regflow.plans.model import NetworkModel

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(causal_flows(NetworkModel.from_inputs(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.findall(r"(\w+) \[regulator#\d+\], \[regulator#\d+\], LeftOuter", plan) == ["BroadcastHashJoin"]

"""Queries on a stored model equal those on the raw results, and stored evidence has few files."""

import glob

from regflow.operators import evidence as e
from regflow.plans import network_jobs
from regflow.operators.literature import all_term_counts
from regflow.operators.network import causal_flows
from regflow.plans.evidence_load import append_table, read_facts, store_new_facts, term_counts
from regflow.plans.model import NetworkModel
from regflow.plans.network_load import load_causal_network
from regflow.sources.tables import read_input
from tests.conftest import spark_rows


def test_network_jobs_on_a_stored_model(spark, sf0001, scratch_dir):
    jobs = [network_jobs.causal_flows_job, network_jobs.program_genes_job, network_jobs.model_summary_job, network_jobs.regulator_targets_job]
    want = [spark_rows(job(spark, sf0001)) for job in jobs]
    load_causal_network(read_input(spark, sf0001, "causal_results"), read_input(spark, sf0001, "gene_ids"), scratch_dir)
    spark.conf.set(network_jobs.MODEL_CONF, scratch_dir)
    try:
        assert [spark_rows(job(spark, sf0001)) for job in jobs] == want
    finally:
        spark.conf.unset(network_jobs.MODEL_CONF)


def test_stored_edges_join_without_a_shuffle(spark, sf0001, scratch_dir):
    raw, gene_ids = read_input(spark, sf0001, "causal_results"), read_input(spark, sf0001, "gene_ids")
    load_causal_network(raw, gene_ids, scratch_dir)
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.shuffle.partitions", 5)  # a later session may have other settings than the load had
    try:
        model = NetworkModel.from_store(spark, scratch_dir)
        joined = model.mutation_edges.join(model.regulator_edges, ["regulon", "regulator"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        built = NetworkModel(raw=raw, gene_ids=gene_ids)
        assert spark_rows(joined) == spark_rows(built.mutation_edges.join(built.regulator_edges, ["regulon", "regulator"]))
        assert spark_rows(causal_flows(model)) == spark_rows(causal_flows(built))
        load_causal_network(raw.limit(0), gene_ids, f"{scratch_dir}/empty")
        assert causal_flows(NetworkModel.from_store(spark, f"{scratch_dir}/empty")).count() == 0
        load_causal_network(raw, gene_ids, scratch_dir)
        assert NetworkModel.from_store(spark, scratch_dir).mutation_edges.count() == raw.count()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_one_file_per_relation_and_tier(spark, sf0001, scratch_dir):
    facts = e.build_evidence(e.read_evidence_files(read_input(spark, sf0001, "evidence_lines"))).repartition(16).cache()
    store_new_facts(spark, scratch_dir, facts)
    groups = facts.select("relation", "hr").distinct().count()
    assert len(glob.glob(f"{scratch_dir}/evidence/*/*/*.parquet")) == groups
    assert spark_rows(read_facts(spark, scratch_dir)) == spark_rows(facts.select(*e.FACT_COLUMNS))
    store_new_facts(spark, scratch_dir, facts)
    assert read_facts(spark, scratch_dir).count() == facts.count()
    facts.unpersist()


def test_term_counts_grow_with_loads_and_need_no_old_facts(spark, scratch_dir):
    rows = [("mutation_drug", 2, "KRAS", "Drug A", pmid) for pmid in ("0", "63", "64", "007", "7", "PMC7", "9223372036854775807", "99999999999999999999")]
    rows += [("disease_mutation", 2, "kras", "KRAS", "5"), ("cancer_mutation", 2, "KRAS", "x", "5"), ("disease_regulon", 1, "KRAS", "R-1", "5")]
    facts = spark.createDataFrame(rows, "relation string, hr int, left_name string, right_name string, pmid string")
    want = spark_rows(all_term_counts(facts))
    assert (2, "kras", 2, 0, 0, 0, 8) in want and (2, "drug a", 0, 0, 0, 0, 8) in want and (1, "kras", 0, 0, 1, 0, 0) in want
    store_new_facts(spark, scratch_dir, facts.where("pmid < '6'"))
    store_new_facts(spark, scratch_dir, facts)
    store_new_facts(spark, scratch_dir, facts)
    assert spark_rows(term_counts(spark, scratch_dir)) == want
    assert not any("/evidence/" in f for f in term_counts(spark, scratch_dir).inputFiles())


def test_a_store_without_bitmaps_gets_them_with_the_next_load(spark, scratch_dir):
    facts = spark.createDataFrame([("mutation_drug", 2, "A", "B", str(i)) for i in range(200)],
                                  "relation string, hr int, left_name string, right_name string, pmid string")
    append_table(facts.where("pmid < '5'"), f"{scratch_dir}/evidence", ("relation", "hr"))
    assert spark_rows(term_counts(spark, scratch_dir)) == spark_rows(all_term_counts(facts.where("pmid < '5'")))
    store_new_facts(spark, scratch_dir, facts)
    assert spark_rows(term_counts(spark, scratch_dir)) == [(2, "a", 0, 0, 0, 0, 200), (2, "b", 0, 0, 0, 0, 200)]

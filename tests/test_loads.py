"""Loads and stores: idempotent reruns, the evidence stream with restarts, JSON export round trip."""

import glob
import json
import os

from pyspark.sql import functions as F

from regflow import schemas
from regflow.operators import evidence as e
from regflow.operators import network as q
from regflow.plans import evidence_load, network_load
from regflow.plans.model import NetworkModel, read_model_table
from regflow.sources.sinks import export_json, replace_table
from regflow.sources.tables import read_input
from regflow.streaming.evidence_stream import kept_lines, process_batch, stream_evidence_load
from tests.conftest import frame, spark_rows


def test_network_load_skips_filled_tables_and_reruns_alike(spark, sf0001, scratch_dir):
    raw = read_input(spark, sf0001, "causal_results")
    ids = read_input(spark, sf0001, "gene_ids")
    first = {r["table_name"]: r["rows"] for r in network_load.load_causal_network(raw, ids, scratch_dir).collect()}
    again = {r["table_name"]: r["rows"] for r in network_load.load_causal_network(raw, ids, scratch_dir).collect()}
    assert first == again and len(first) == 9 and all(v > 0 for v in first.values())
    stored = NetworkModel.from_store(spark, scratch_dir)
    built = NetworkModel.from_inputs(spark, sf0001)
    assert spark_rows(q.causal_flows(stored)) == spark_rows(q.causal_flows(built))


def test_program_reload_replaces_the_table_and_keeps_hazards(spark, sf0001, scratch_dir):
    raw = read_input(spark, sf0001, "causal_results")
    network_load.load_causal_network(raw, read_input(spark, sf0001, "gene_ids"), scratch_dir)
    before = [tuple(r) for r in read_model_table(spark, scratch_dir, "regulons").collect()]
    shifted = raw.withColumn("trans_program", F.lit("41.0")).withColumn("hazard_ratio", F.lit(9.0))
    shifted = shifted.where(F.col("row_ord") % 2 == 0)
    after = {r["regulon"]: r for r in network_load.update_programs(spark, scratch_dir, shifted).collect()}
    touched = {r["regulon"] for r in shifted.select("regulon").distinct().collect()}
    assert len(after) == len(before)
    for regulon, hazard, program in before:
        assert after[regulon]["hazard_ratio"] == hazard
        assert after[regulon]["trans_program"] == (41 if regulon in touched else program)
    assert {r["regulon"]: r for r in spark.read.parquet(f"{scratch_dir}/regulons").collect()} == after
    old = glob.glob(f"{scratch_dir}/regulons__old_*")
    assert sorted(map(tuple, spark.read.parquet(*old).collect())) == sorted(before)
    # As if a reload had stopped after it moved the old table away.
    os.rename(f"{scratch_dir}/regulons", f"{scratch_dir}/regulons__new_1")
    replace_table(frame(spark, [("R", 1.0, 2)], "regulon string, hazard_ratio double, trans_program int"), f"{scratch_dir}/regulons")
    assert len(glob.glob(f"{scratch_dir}/regulons__old_*")) == 2 and not glob.glob(f"{scratch_dir}/regulons__new_*")
    replace_table(spark.read.parquet(*old), f"{scratch_dir}/regulons")
    rerun = {r["table_name"]: r["rows"] for r in network_load.load_causal_network(
        raw, read_input(spark, sf0001, "gene_ids"), scratch_dir).collect()}
    assert rerun["regulons"] == len(before)


def test_evidence_load_reruns_add_nothing(spark, sf0001, scratch_dir):
    lines = read_input(spark, sf0001, "evidence_lines")
    first = spark_rows(evidence_load.load_evidence(lines, scratch_dir))
    second = spark_rows(evidence_load.load_evidence(lines, scratch_dir))
    assert first == second == spark_rows(e.build_evidence(e.read_evidence_files(lines)))
    ids = spark.read.parquet(f"{scratch_dir}/entities")
    assert ids.count() == ids.select("kind", "name").distinct().count() == ids.select("kind", "id").distinct().count()
    assert os.path.isdir(f"{scratch_dir}/evidence/relation=disease_mutation")


def _write_batches(spark, lines, folder, batches):
    """Split lines into files so that some headers arrive after their data lines."""
    tagged = lines.withColumn("batch", F.when(F.col("line_no") == 0, F.lit(batches - 1)).otherwise(
        F.abs(F.hash("file_name", "line_no")) % (batches - 1)))
    for b in range(batches):
        tagged.where(F.col("batch") == b).drop("batch").coalesce(1).write.parquet(f"{folder}/part-{b:03d}")


def test_evidence_stream_survives_late_headers_and_restarts(spark, sf0001, scratch_dir):
    lines = read_input(spark, sf0001, "evidence_lines")
    source = f"{scratch_dir}/source"
    _write_batches(spark, lines, source, 4)
    store, checkpoint = f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    pattern = f"{source}/part-00[0-1]/*.parquet"
    stream_evidence_load(spark, pattern, store, checkpoint, max_files_per_trigger=1)
    # A restart over a wider source resumes from the checkpoint.
    stream_evidence_load(spark, f"{source}/*/*.parquet", f"{store}", f"{checkpoint}-all", max_files_per_trigger=1)
    result = stream_evidence_load(spark, f"{source}/*/*.parquet", store, f"{checkpoint}-all", max_files_per_trigger=2)
    want = spark_rows(e.build_evidence(e.read_evidence_files(lines)))
    assert spark_rows(result) == want


def test_a_batch_reads_only_the_lines_of_its_files(spark, scratch_dir):
    # Made-up early lines of 200 files whose headers haven't come.
    lines = spark.range(2000).select(F.concat(F.lit("f"), F.col("id") % 200).alias("file_name"), (F.col("id") + 1).alias("line_no"), F.lit("x").alias("line"))
    process_batch(lines, scratch_dir)
    kept = kept_lines(spark, f"{scratch_dir}/staged_lines", frame(spark, [("f7",)], "file_name string"))
    assert sorted(r["line_no"] for r in kept.collect()) == list(range(8, 2000, 200))
    pruned = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "file_key" in pruned and len(glob.glob(f"{scratch_dir}/staged_lines/file_key=*")) > 100


def test_flow_export_keeps_null_fields(spark, sf0001, scratch_dir):
    flows = q.causal_flows(NetworkModel.from_inputs(spark, sf0001)).withColumn(
        "trans_program", F.when(F.col("row_ord") % 3 == 0, F.lit(None)).otherwise(F.col("trans_program")))
    target = f"{scratch_dir}/flows"
    export_json(flows, target)
    first = json.loads(open(sorted(glob.glob(f"{target}/part-*"))[0]).readline())
    assert set(first) == {f.name for f in schemas.FLOWS.fields}
    text = "".join(open(p).read() for p in glob.glob(f"{target}/part-*"))
    assert '"trans_program":null' in text
    assert spark_rows(spark.read.schema(schemas.FLOWS).json(target)) == spark_rows(flows)


def test_an_interrupted_load_is_healed_by_a_rerun(spark, sf0001, scratch_dir):
    lines = read_input(spark, sf0001, "evidence_lines")
    facts = e.build_evidence(e.read_evidence_files(lines))
    # Facts stored but the entity step never ran, as if the load stopped there.
    evidence_load.store_new_facts(spark, scratch_dir, facts)
    evidence_load.load_evidence(lines, scratch_dir)
    named = spark.read.parquet(f"{scratch_dir}/entities").select("kind", "name")
    assert e.entity_names(facts).join(named, ["kind", "name"], "left_anti").count() == 0

"""Round trips through the raw file formats, each in a fresh folder."""

import os

from pyspark.sql import functions as F

from regflow.operators import regulon_json as rj
from regflow.sources.files import (
    CAUSAL_RESULTS_COLUMNS,
    read_causal_results_tsv,
    read_documents,
    read_id_map_tsv,
    read_text_lines,
)
from regflow.sources.tables import read_input
from tests.conftest import spark_rows


def _write_tsv(df, folder):
    (df.coalesce(1).write.option("sep", "\t").option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def test_causal_results_tsv_keeps_file_order_and_values(spark, sf0001, scratch_dir):
    table = read_input(spark, sf0001, "causal_results")
    renamed = table.orderBy("row_ord").select(*[F.col(c).alias(h) for h, c in CAUSAL_RESULTS_COLUMNS.items()])
    _write_tsv(renamed, f"{scratch_dir}/results")
    back = read_causal_results_tsv(spark, f"{scratch_dir}/results")
    ordered = sorted(table.select("row_ord").collect())
    rank = {r[0]: i for i, r in enumerate(ordered)}
    want = [(rank[r["row_ord"]], r["mutation"], r["regulon"], r["hazard_ratio"], r["regulon_genes"])
            for r in table.collect()]
    got = [(r["row_ord"], r["mutation"], r["regulon"], r["hazard_ratio"], r["regulon_genes"]) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_id_map_tsv_numbers_lines_in_file_order(spark, sf0001, scratch_dir):
    table = read_input(spark, sf0001, "gene_ids").where(F.col("entrez").isNotNull() & (F.col("entrez") != ""))
    _write_tsv(table.orderBy("line_no").select("ensembl", "entrez", "preferred"), f"{scratch_dir}/ids")
    back = read_id_map_tsv(spark, f"{scratch_dir}/ids")
    want = [(i + 1, r["ensembl"], r["entrez"]) for i, r in enumerate(table.orderBy("line_no").collect())]
    assert sorted(tuple(r) for r in back.select("line_no", "ensembl", "entrez").collect()) == want


def test_text_lines_number_each_file_from_zero(spark, sf0001, scratch_dir):
    lines = read_input(spark, sf0001, "evidence_lines").dropDuplicates(["file_name", "line_no"])
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").limit(3).collect()]
    for i, name in enumerate(names):
        rows = [r["line"] for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        with open(os.path.join(scratch_dir, f"f{i}.txt"), "w", encoding="utf-8") as out:
            out.write("\n".join(rows) + "\n")
    back = read_text_lines(spark, scratch_dir)
    for i, name in enumerate(names):
        want = [(r["line_no"], r["line"]) for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        got = sorted((r["line_no"], r["line"]) for r in back.where(F.col("file_name").endswith(f"/f{i}.txt")).collect())
        assert got == want


def test_json_documents_read_whole_files(spark, sf0001, scratch_dir):
    docs = read_input(spark, sf0001, "regulon_json")
    for i, row in enumerate(docs.collect()):
        with open(os.path.join(scratch_dir, f"doc{i}.json"), "w", encoding="utf-8") as out:
            out.write(row["content"])
    back = read_documents(spark, f"{scratch_dir}/*.json")
    want = spark_rows(rj.read_regulon_json(docs).drop("file_name"))
    assert spark_rows(rj.read_regulon_json(back).drop("file_name")) == want


def test_results_files_with_own_headers_and_quoted_cells(spark, scratch_dir):
    # Made-up result lines: columns in another order in each file, a cell with a tab, a line break and quotes, and a blank one.
    with open(os.path.join(scratch_dir, "a.tsv"), "w", encoding="utf-8") as out:
        out.write('\tRegulon\tMutation\tHazardRatio\n0\tR-1\t"a\t""b""\nc"\t1.25\n1\tR-2\t x \tNaN\n')
    with open(os.path.join(scratch_dir, "b.tsv"), "w", encoding="utf-8") as out:
        out.write('Mutation\tHazardRatio\tOther\tRegulon\n""\t\t7\tR-3\n')
    rows = read_causal_results_tsv(spark, scratch_dir).select("row_ord", "regulon", "mutation", "hazard_ratio", "spearman_r").collect()
    assert sorted(map(tuple, rows)) == [(0, "R-1", 'a\t"b"\nc', 1.25, None), (1, "R-2", " x ", None, None), (2, "R-3", None, None, None)]


def test_lines_of_split_files_are_numbered_without_a_sort(spark, scratch_dir):
    for name, count in (("a", 900), ("b", 700)):
        with open(os.path.join(scratch_dir, f"{name}.tsv"), "w", encoding="utf-8") as out:
            out.write("Mutation\tRegulon\n" + "".join(f"{name}{i}\tR\n" for i in range(count)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        rows = read_causal_results_tsv(spark, scratch_dir, line_breaks_in_cells=False)
        assert rows.rdd.getNumPartitions() > 8
        got = [r["mutation"] for r in sorted(rows.select("row_ord", "mutation").collect())]
        assert got == [f"a{i}" for i in range(900)] + [f"b{i}" for i in range(700)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_of_results_files_are_not_moved_to_their_file(spark, scratch_dir):
    for name in "ab":
        with open(os.path.join(scratch_dir, f"{name}.tsv"), "w", encoding="utf-8") as out:
            out.write("Regulon\tMutation\n" + "".join(f"R\t{name}{i}\n" for i in range(50)))
    # No table is small enough for Spark to broadcast it unasked.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_causal_results_tsv(spark, scratch_dir)
        assert [r["mutation"] for r in sorted(rows.select("row_ord", "mutation").collect())] == [f"{name}{i}" for name in "ab" for i in range(50)]
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

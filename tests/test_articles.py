"""Stored articles, pages of article ids and the blocked entity index. All records and facts are made up for these tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regflow.operators import evidence as e
from regflow.operators import literature as lit
from regflow.operators.proteins import extract_protein_functions
from regflow.plans import articles_load, evidence_load, literature_jobs
from regflow.sources.tables import read_input
from tests.conftest import frame, spark_rows

ARTICLE = ("<PubmedArticle><MedlineCitation><PMID>{}</PMID><Article><ArticleTitle>{}</ArticleTitle></Article>"
           "</MedlineCitation></PubmedArticle>")
RECORD = "record_no long, xml string"


def test_every_well_formed_record_counts(spark):
    record = ARTICLE.format("{}", "a &lt; b")
    rows = [
        '<!DOCTYPE PubmedArticle [<!ENTITY name "value"> <!ELEMENT i ANY>]>' + record.format(1),
        "<!-- first --><!DOCTYPE PubmedArticle>" + record.format(2),
        record.format(3).replace("</Article>", "<whole>x</whole></Article>"),
        "<Other><MedlineCitation><PMID>4</PMID></MedlineCitation></Other>",
    ]
    articles = lit.extract_articles(frame(spark, list(enumerate(rows)), RECORD))
    assert spark_rows(articles, ["pmid", "title"]) == [("1", "a < b"), ("2", "a < b"), ("3", "a < b")]
    protein = '<!-- x --><!DOCTYPE u [<!ELEMENT u ANY>]><u><entry><comment type="function"><text>F</text></comment></entry><whole/></u>'
    assert extract_protein_functions(frame(spark, [("p", protein)], "uniprot_id string, xml string")).first()[1] == "F"


def test_articles_in_parts_equal_articles_at_once(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(n, ARTICLE.format(rng.randrange(80), f"title {n}")[:-1 if n % 11 == 0 else None]) for n in range(300)]
    rng.shuffle(rows)
    facts = frame(spark, [("mutation_drug", 2, "m", d, str(n)) for n in range(60, 100) for d in "ab"], ", ".join(
        f"{c} {'int' if c == 'hr' else 'string'}" for c in e.FACT_COLUMNS))
    whole = spark_rows(articles_load.load_articles(frame(spark, rows, RECORD), facts, f"{scratch_dir}/whole"))
    articles = spark_rows(articles_load.read_articles(spark, f"{scratch_dir}/whole"))
    for part in (rows[:100], rows[100:250], rows[250:], rows[:100], []):
        counts = articles_load.load_articles(frame(spark, part, RECORD), facts, f"{scratch_dir}/parts")
    assert spark_rows(counts) == whole
    assert spark_rows(articles_load.read_articles(spark, f"{scratch_dir}/parts")) == articles
    assert spark.read.parquet(f"{scratch_dir}/parts/malformed_citations").count() == sum(n % 11 == 0 for n, _ in rows)
    latest = {}
    for n, xml in sorted(rows):
        if n % 11:
            latest[xml.split("<PMID>")[1].split("<")[0]] = f"title {n}"
    assert {r[0]: r[1] for r in articles} == latest
    assert whole == sorted(((p, p in latest, 2 if 60 <= int(p) < 100 else 0) for p in latest.keys() | {str(n) for n in range(60, 100)}), key=repr)


def rows_read(df):
    """Rows that the scan of a simple plan has given after running it."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_a_page_skips_most_row_groups(spark, scratch_dir):
    # Random ids, so that every row group spans nearly all of them and only the Bloom filters tell groups apart.
    records = spark.range(20_000).select(F.col("id").alias("record_no"), F.format_string(
        ARTICLE.format("%s", "%s"), F.abs(F.xxhash64("id")).cast("string"), F.sha2(F.col("id").cast("string"), 256)).alias("xml"))
    for part in range(8):
        articles_load.add_articles(records.where(F.col("record_no") % 8 == part).coalesce(1), scratch_dir, row_group_bytes=20_000)
    stored = spark.read.parquet(f"{scratch_dir}/articles")
    ids = [r[0] for r in stored.where("record_no % 7000 = 5").select("pmid").collect()]
    wanted = F.lit(False)
    for pmid in ids:
        wanted |= F.col("pmid") == pmid
    found = stored.where(wanted)
    assert found.count() == len(ids) == 3
    assert rows_read(found) < 5_000
    page = frame(spark, [(1, ids[0], 3), (2, "none", 3), (3, ids[1], 3)], "position int, pmid string, total long")
    assert sorted(r["position"] for r in lit.articles_of_page(articles_load.read_articles(spark, scratch_dir), page).collect()) == [1, 3]


@pytest.mark.parametrize("size", [1, 7, 50, 5000])
def test_pages_equal_the_sorted_list(spark, size):
    rng = random.Random(size)
    kinds = [lambda: str(rng.randrange(200)), lambda: str(rng.randrange(10**8)), lambda: rng.choice(["x", "x1", "007", "7", "-5", "", "xyzzy2"]),
             lambda: str(30_000_000 + rng.randrange(3000)), lambda: str(rng.randrange(10**30))]
    ids = sorted({(rng.choice([1, 2]), rng.choice(kinds)()) for _ in range(900)},
                 key=lambda r: (r[0], (1, int(r[1])) if r[1].lstrip("-").isdigit() else (0, 0), r[1].encode()))
    table = frame(spark, rng.sample(ids, len(ids)), "branch int, pmid string").repartition(5)
    for page in {1, 2, len(ids) // size // 2 + 1, -(-len(ids) // size), len(ids) // size + 2}:
        found = lit.page_pmids(table, page, size).collect()
        lo = (page - 1) * size if len(ids) > size else 0
        assert sorted(map(tuple, found)) == [(lo + i, b, p, len(ids)) for i, (b, p) in enumerate(ids[lo:lo + size], 1)]


def test_a_frequent_name_spreads_over_blocks(spark, sf0001, scratch_dir):
    facts = literature_jobs.facts(spark, sf0001)
    assert spark_rows(e.join_blocks(e.entity_blocks(facts, 3))) == spark_rows(e.entity_index(facts))
    hot = frame(spark, [("mutation_drug", 2, "hot", "d", str(n)) for n in range(1000)] + [("mutation_drug", 2, "m", "d", "5")],
                "relation string, hr int, left_name string, right_name string, pmid string")
    blocks = e.entity_blocks(hot, 100).where("name = 'hot'").orderBy("first_pmid").collect()
    assert len(blocks) >= 10 and max(len(b["pmids"]) for b in blocks) <= 100
    assert [p for b in blocks for p in b["pmids"]] == sorted(str(n) for n in range(1000))
    assert all(a["last_pmid"] < b["first_pmid"] for a, b in zip(blocks, blocks[1:]))
    long = Counter(tuple(r) for r in literature_jobs.entity_index_long_job(spark, sf0001).collect())
    assert long == Counter((*r[:4], p) for r in e.entity_index(facts).collect() for p in r["pmids"])


def test_literature_jobs_on_stored_tables(spark, sf0001, scratch_dir):
    jobs = [literature_jobs.pair_counts_job, literature_jobs.page_pmids_job, literature_jobs.pair_documents_job, literature_jobs.term_documents_job,
            literature_jobs.disease_facet_job]
    want = [spark_rows(job(spark, sf0001)) for job in jobs]
    evidence_load.load_evidence(read_input(spark, sf0001, "evidence_lines"), f"{scratch_dir}/evidence")
    articles_load.add_articles(read_input(spark, sf0001, "citation_xml"), f"{scratch_dir}/articles")
    spark.conf.set(literature_jobs.EVIDENCE_CONF, f"{scratch_dir}/evidence")
    spark.conf.set(literature_jobs.ARTICLES_CONF, f"{scratch_dir}/articles")
    try:
        nowhere = os.path.join(scratch_dir, "no-inputs")
        assert [spark_rows(job(spark, nowhere)) for job in jobs] == want
    finally:
        spark.conf.unset(literature_jobs.EVIDENCE_CONF)
        spark.conf.unset(literature_jobs.ARTICLES_CONF)

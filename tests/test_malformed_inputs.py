"""Malformed records, documents and numbers, all made up for these tests, give no result and fail no job."""

import pytest

from regflow.__main__ import job_parameters
from regflow.operators import literature as lit
from regflow.operators import network_build as nb
from regflow.operators import regulon_json as rj
from regflow.operators.proteins import extract_protein_functions
from regflow.plans import literature_jobs, network_jobs
from regflow.plans.model import NetworkModel
from regflow.sources.tables import read_input
from tests.conftest import frame, spark_rows

ARTICLE = ("<PubmedArticle><MedlineCitation><PMID>\n {} \n</PMID><Article><ArticleTitle>T</ArticleTitle></Article>"
           "</MedlineCitation></PubmedArticle>")
BROKEN = ["{} trailing", "{0}{0}", "", "  ", "{}</whole>", "{}</whole><whole>", "lead {}"]


def test_only_whole_citation_records_give_articles(spark):
    good = ['<?xml version="1.0"?>' + ARTICLE.format(1), " " + ARTICLE.format(2) + "\n"]
    bad = [b.format(ARTICLE.format(9)) for b in BROKEN] + [ARTICLE.format(9)[:-5], None]
    records = frame(spark, list(enumerate(good + bad)), "record_no long, xml string")
    assert spark_rows(lit.extract_articles(records), ["pmid"]) == [("1",), ("2",)]


def test_an_id_with_line_breaks_reaches_its_page(spark):
    records = frame(spark, [(1, ARTICLE.format(77))], "record_no long, xml string")
    facts = frame(spark, [("mutation_drug", 2, "m", "d", "77")], "relation string, hr int, left_name string, right_name string, pmid string")
    page = lit.term_documents(facts, None, "mutation_drug", 2, "m", records=records)
    assert [r["pmid"] for r in page.collect()] == ["77"]


def test_malformed_protein_records_have_no_function(spark):
    entry = '<u xmlns="x"><entry><comment type="function"><text>F</text></comment></entry></u>'
    rows = [("ok", entry)] + [(str(i), b.format(entry)) for i, b in enumerate(BROKEN)] + [("cut", entry[:-3])]
    got = dict(spark_rows(extract_protein_functions(frame(spark, rows, "uniprot_id string, xml string"))))
    assert got.pop("ok") == "F" and set(got.values()) == {"-"}


def test_regulon_json_with_anything_after_it_gives_no_rows(spark):
    doc = '{"a_1": {"genes": ["g"], "edge_1": ["a", "up_regulates", "r"], "edge_2": ["r", "activates", "a_1"]}}'
    rows = [("ok", doc + " \n"), ("junk", doc + " junk"), ("two", doc + doc), ("list", doc + "," + doc), ("cut", doc[:-1]), ("none", None)]
    assert [r["file_name"] for r in rj.read_regulon_json(frame(spark, rows, "file_name string, content string")).collect()] == ["ok"]


def test_stored_json_network_opens_as_a_model(spark, sf0001, scratch_dir):
    network = rj.json_network(rj.read_regulon_json(read_input(spark, sf0001, "regulon_json")))
    for name, table in rj.json_model_tables(network).items():
        table.write.parquet(f"{scratch_dir}/{name}")
    model = NetworkModel.from_store(spark, scratch_dir)
    built = NetworkModel.from_inputs(spark, sf0001)
    for name in ("regulons", "mutation_edges", "regulator_edges", "regulon_genes"):
        assert set(getattr(model, name).dtypes) == set(getattr(built, name).dtypes)
    assert model.regulons.count() > 0
    with pytest.raises(ValueError):
        model.genes


def test_programs_are_decimal_numbers_only(spark):
    texts = {"a": "7", "b": "7.0", "c": "7d", "d": "7f", "e": "x", "f": None, "g": "0x7"}
    raw = frame(spark, [(i, r, 1.0, t) for i, (r, t) in enumerate(texts.items())], "row_ord long, regulon string, hazard_ratio double, trans_program string")
    want = {r: 7 if r in "ab" else None for r in texts}
    built = nb.build_regulons(raw)
    assert {r["regulon"]: r["trans_program"] for r in built.collect()} == want
    kept = frame(spark, [(r, 1.0, 3) for r in texts], "regulon string, hazard_ratio double, trans_program int")
    assert {r["regulon"]: r["trans_program"] for r in nb.update_programs(kept, raw).collect()} == {r: p or 3 for r, p in want.items()}


def test_a_prefix_may_hold_a_backslash(spark, sf0001):
    assert network_jobs.complete_terms_job(spark, sf0001, prefix="a\\b").count() == 0


def test_literature_jobs_take_other_tiers_and_names(spark, sf0001):
    facts = literature_jobs.facts(spark, sf0001)
    other = facts.where("relation = 'disease_mutation' AND hr = 3").first()
    counts = literature_jobs.pair_counts_job(spark, sf0001, hr=3, disease=other["left_name"], mutation=other["right_name"])
    assert spark_rows(counts) == spark_rows(lit.pair_counts(facts, 3, disease=other["left_name"], mutation=other["right_name"]))
    facet = literature_jobs.mutation_facet_job(spark, sf0001, hr=3, disease=other["left_name"])
    assert other["right_name"] in {r["name"] for r in facet.collect()}
    page = literature_jobs.pair_documents_job(spark, sf0001, hr=3, left=other["left_name"], right=other["right_name"], size=2)
    assert page.count() <= 2


def test_command_line_parameters_follow_the_job():
    job = literature_jobs.pair_documents_job
    assert job_parameters(job, ["hr=3", "left=a=b"]) == {"hr": 3, "left": "a=b"}
    with pytest.raises(ValueError):
        job_parameters(job, ["color=red"])

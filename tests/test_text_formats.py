"""Citation XML, protein XML, regulon JSON and highlighting against brute-force Python.

The XML and JSON checks parse every record of the sf0.01 and odd inputs with
the Python standard library and compare the results row by row.
"""

import json
import os
import xml.etree.ElementTree as ET

import pytest

from regflow.operators import literature as lit
from regflow.operators import proteins as p
from regflow.operators import regulon_json as rj
from regflow.sources.tables import read_input
from tests.conftest import data_root, frame


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _function_text(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "-"
    found = [c for entry in root.iter() if _local(entry.tag) == "entry" for c in entry
             if _local(c.tag) == "comment" and c.get("type") == "function"]
    if not found:
        return "-"
    return "".join("".join(t.itertext()) for t in found[-1] if _local(t.tag) == "text")


def _article(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    cit = root.find("MedlineCitation")
    art = cit.find("Article")
    title = art.find("ArticleTitle")
    abstracts = art.findall("Abstract/AbstractText")
    dates = art.findall(".//PubDate")
    year = dates[0].find("Year") if dates else None
    month = dates[0].find("Month") if dates else None
    return (
        cit.find("PMID").text.strip(),
        "".join(title.itertext()) if title is not None else None,
        "".join(abstracts[0].itertext()) if abstracts else "",
        f"{year.text}/{month.text}" if year is not None and month is not None else "",
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_protein_functions_match_element_tree(spark, folder):
    records = read_input(spark, os.path.join(data_root(), folder), "protein_xml")
    want = {r["uniprot_id"]: _function_text(r["xml"]) for r in records.collect()}
    got = {r["uniprot_id"]: r["function"] for r in p.extract_protein_functions(records).collect()}
    assert got == want
    assert "-" in got.values()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_match_element_tree(spark, folder):
    records = read_input(spark, os.path.join(data_root(), folder), "citation_xml")
    want = {}
    for r in sorted(records.collect(), key=lambda r: r["record_no"]):
        art = _article(r["xml"])
        if art is not None:
            want[art[0]] = art
    got = {r["pmid"]: tuple(r) for r in lit.extract_articles(records).collect()}
    assert got == want
    _, malformed = lit.split_citation_records(records)
    assert malformed.count() == records.count() - records.join(
        lit.split_citation_records(records)[0].select("record_no"), "record_no", "left_semi").count()


def test_article_fields_on_hand_built_records(spark):
    # Made-up citation records for the test.
    records = frame(spark, [
        (1, "<PubmedArticle><MedlineCitation><PMID> 42 </PMID><Article><ArticleTitle>A <i>B</i> C</ArticleTitle>"
            "<Abstract><AbstractText>x <b>y</b></AbstractText><AbstractText>z</AbstractText></Abstract>"
            "<Journal><JournalIssue><PubDate><Year>2001</Year><Month>Mar</Month></PubDate></JournalIssue></Journal>"
            "</Article></MedlineCitation></PubmedArticle>"),
        (2, "<PubmedArticle><MedlineCitation><PMID>7</PMID><Article><ArticleTitle>T</ArticleTitle>"
            "<Abstract><AbstractText/></Abstract><Journal><JournalIssue><PubDate><MedlineDate>1999 Spring"
            "</MedlineDate></PubDate></JournalIssue></Journal></Article></MedlineCitation></PubmedArticle>"),
        (3, "<PubmedArticle><MedlineCitation><PMID>8</PMID><Article><ArticleTitle>cut"),
        (4, "<PubmedArticle><MedlineCitation><PMID>7</PMID><Article><ArticleTitle>Later</ArticleTitle>"
            "<Journal><JournalIssue><PubDate><Year>2003</Year></PubDate></JournalIssue></Journal>"
            "</Article></MedlineCitation></PubmedArticle>"),
    ], "record_no bigint, xml string")
    got = sorted(tuple(r) for r in lit.extract_articles(records).collect())
    assert got == [("42", "A B C", "x y", "2001/Mar"), ("7", "Later", "", "")]


def test_highlight_is_literal_case_insensitive_and_in_term_order(spark):
    arts = frame(spark, [("1", "T(4;14) and t(4;14); a.b costs $5 ÄB"), ("2", None)], "pmid string, abstract string")
    got = {r["pmid"]: r["abstract"] for r in lit.highlight_articles(arts, ["t(4;14)", "", "a.b", "$5", "äb"]).collect()}
    m = '<span class="marked">{}</span>'
    assert got["1"] == f"{m.format('t(4;14)')} and {m.format('t(4;14)')}; {m.format('a.b')} costs {m.format('$5')} {m.format('äb')}"
    assert got["2"] is None
    later = {r["pmid"]: r["abstract"] for r in lit.highlight_articles(arts, ["and", "span"]).collect()}
    assert later["1"].count('<span class="marked">span</span>') == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regulon_json_matches_python_json(spark, folder):
    docs = read_input(spark, os.path.join(data_root(), folder), "regulon_json")
    want = []
    for r in docs.collect():
        try:
            content = json.loads(r["content"])
        except ValueError:
            continue
        for key, value in content.items():
            want.append((r["file_name"], key, tuple(value.get("genes") or ()), tuple(value.get("edge_1") or ()),
                         tuple(value.get("edge_2") or ())))
    got = [(r["file_name"], r["regulon_id"], tuple(r["genes"] or ()), tuple(r["edge_1"] or ()), tuple(r["edge_2"] or ()))
           for r in rj.read_regulon_json(docs).collect()]
    assert sorted(got) == sorted(want)


def test_regulon_json_ids_are_opaque_and_bad_files_give_nothing(spark):
    docs = frame(spark, [
        ("a.json", json.dumps({"t(4;14)_1_x": {"genes": ["G1", "G1", "G2"],
                                              "edge_1": ["t(4;14)", "up_regulates", "NSD2"],
                                              "edge_2": ["NSD2", "activates", "t(4;14)_1_x"]}})),
        ("b.json", "{not json"),
    ], "file_name string, content string")
    entries = rj.read_regulon_json(docs)
    assert [r["genes"] for r in entries.collect()] == [["G1", "G1", "G2"]]
    net = sorted(tuple(r) for r in rj.json_network(entries).collect())
    assert net == [("member", "t(4;14)_1_x", "G1", None, None), ("member", "t(4;14)_1_x", "G2", None, None),
                   ("mutation_edge", "t(4;14)_1_x", "t(4;14)", "NSD2", "up-regulates"),
                   ("regulator_edge", "t(4;14)_1_x", None, "NSD2", "activates")]
    kinds = sorted(tuple(r) for r in rj.json_entities(entries).collect())
    assert kinds == [("gene", "G1"), ("gene", "G2"), ("mutation", "t(4;14)"), ("regulator", "NSD2")]


def _python_highlight(text, terms):
    import re

    for term in terms:
        if term:
            marked = '<span class="marked">' + term + "</span>"
            text = re.sub(re.escape(term), lambda _: marked, text, flags=re.IGNORECASE)
    return text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_highlighting_matches_python_re_over_all_abstracts(spark, folder):
    from regflow.plans import literature_jobs

    data_dir = os.path.join(data_root(), folder)
    articles = lit.extract_articles(read_input(spark, data_dir, "citation_xml"))
    terms = list(literature_jobs.HIGHLIGHT_TERMS)
    want = {r["pmid"]: _python_highlight(r["abstract"], terms) for r in articles.collect()}
    got = {r["pmid"]: r["abstract"] for r in literature_jobs.highlight_articles_job(spark, data_dir).collect()}
    assert got == want
    assert any('<span class="marked">' in v for v in got.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gene_annotation_matches_python_joins(spark, folder):
    from regflow.plans import annotation_jobs, network_jobs
    from regflow.plans.oracle import sql_for
    from tests.conftest import duck_for

    data_dir = os.path.join(data_root(), folder)
    duck = duck_for(data_dir)
    genes = duck.execute(sql_for("build_genes")).fetchall()
    xrefs = {r["ensembl_id"]: r for r in read_input(spark, data_dir, "gene_xrefs").collect()}
    functions = {r["uniprot_id"]: _function_text(r["xml"]) for r in read_input(spark, data_dir, "protein_xml").collect()}
    want = {}
    for ensembl_id, entrez_id, preferred in genes:
        ref = xrefs.get(ensembl_id)
        description = ref["description"] if ref is not None and ref["description"] is not None else "-"
        ids = ref["uniprot_ids"] if ref is not None else None
        uniprot = ids[0] if ids else "-"
        function = functions.get(uniprot, "-") if uniprot != "-" else "-"
        want[ensembl_id] = (ensembl_id, entrez_id, preferred, description, uniprot, function)
    got = {r["ensembl_id"]: tuple(r) for r in annotation_jobs.annotate_genes_job(spark, data_dir).collect()}
    assert got == want
    resolved = {r["term"]: r for r in network_jobs.resolve_genes_job(spark, data_dir).collect()}
    info = {r["term"]: tuple(r) for r in annotation_jobs.gene_info_job(spark, data_dir).collect()}
    assert set(info) == set(resolved)
    for term, r in resolved.items():
        if r["ensembl_id"] == "NA":
            assert info[term] == (term, "NA", "NA", "NA", "-", "-", "-")
        else:
            assert info[term] == (term, *want[r["ensembl_id"]])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_pages_match_paged_ids_and_articles(spark, folder):
    from regflow.plans import literature_jobs
    from regflow.plans.oracle import sql_for
    from tests.conftest import duck_for

    data_dir = os.path.join(data_root(), folder)
    duck = duck_for(data_dir)
    arts = {r["pmid"]: r for r in lit.extract_articles(read_input(spark, data_dir, "citation_xml")).collect()}

    def ordered(sql):
        rows = duck.execute(sql).fetchall()
        key = lambda r: (r[0], int(r[1]) if r[1].isdigit() else -1, r[1])
        return sorted(rows, key=key)

    pair_ids = ordered(sql_for("disease_mutation_pmids"))
    term_ids = ordered("SELECT 1 AS branch, pmid FROM (" + sql_for("term_pmids") + ")")
    for job, ids, terms, assocs in (
        (literature_jobs.pair_documents_job, pair_ids, [literature_jobs.DISEASE, literature_jobs.MUTATION],
         f"{literature_jobs.DISEASE}->{literature_jobs.MUTATION}"),
        (literature_jobs.term_documents_job, term_ids, [literature_jobs.MUTATION], literature_jobs.MUTATION),
    ):
        page = ids if len(ids) <= 10 else ids[:10]
        want = sorted(
            (pos, pmid, arts[pmid]["title"], arts[pmid]["pubdate"], _python_highlight(arts[pmid]["abstract"], terms),
             assocs, len(ids))
            for pos, (_, pmid) in enumerate(page, start=1) if pmid in arts
        )
        got = sorted(tuple(r) for r in job(spark, data_dir).collect())
        assert got == want


def test_highlighting_random_terms_with_regex_characters(spark):
    import random

    rng = random.Random(11)
    alphabet = ["a", "B", "t", "(", ")", ";", "4", "$", "\\", "E", "\\E", "\\Q", ".", "*", "[", "|", " ", "é", "É"]

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    terms = [word(rng.randint(1, 4)) for _ in range(12)] + ["\\E", "$1", "a.b"]
    texts = []
    for _ in range(150):
        parts = [word(rng.randint(0, 5)) for _ in range(4)]
        for i in range(len(parts)):
            if rng.random() < 0.6:
                t = rng.choice(terms)
                parts[i] += t.upper() if rng.random() < 0.5 else t
        texts.append("".join(parts))
    arts = frame(spark, [(str(i), t) for i, t in enumerate(texts)], "pmid string, abstract string")
    got = {r["pmid"]: r["abstract"] for r in lit.highlight_articles(arts, terms).collect()}
    assert got == {str(i): _python_highlight(t, terms) for i, t in enumerate(texts)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_for_ids_equal_the_full_parse_restricted_to_them(spark, folder):
    from pyspark.sql import functions as F

    records = read_input(spark, os.path.join(data_root(), folder), "citation_xml")
    full = lit.extract_articles(records)
    raw_ids = records.select(F.regexp_extract("xml", r"<PMID[^>]*>\s*([^<]*?)\s*</PMID>", 1).alias("pmid"))
    # Every third id seen in the records, plus one that names no record.
    ids = raw_ids.distinct().where(F.abs(F.hash("pmid")) % 3 == 0).unionByName(
        spark.createDataFrame([("99999999999",)], "pmid string"))
    got = {tuple(r) for r in lit.articles_for_ids(records, ids).collect()}
    want = {tuple(r) for r in full.join(ids, "pmid", "left_semi").collect()}
    assert got == want and len(got) > 10
